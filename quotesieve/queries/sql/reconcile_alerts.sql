WITH alerts AS (
    SELECT run_date, exchange, symbol, isin,
        count(*) FILTER (is_saved) AS n_saved, count(*) FILTER (NOT is_saved) AS n_replayed,
        coalesce(list(label ORDER BY label) FILTER (change = 'kept'), []) AS shared,
        coalesce(list(label ORDER BY label) FILTER (change = 'withdrawn'), []) AS only_saved,
        coalesce(list(label ORDER BY label) FILTER (change = 'added'), []) AS only_replayed
    FROM (FROM {{saved_and_replayed_alerts}} UNION ALL BY NAME FROM {{alert_label_changes}})
    GROUP BY run_date, exchange, symbol, isin
)
SELECT run_date, exchange, symbol, isin,
    CASE
        WHEN n_replayed = 0 THEN 'saved_only'
        WHEN n_saved = 0 THEN 'replayed_only'
        WHEN n_saved = n_replayed AND len(only_saved) + len(only_replayed) = 0 THEN 'same'
        ELSE 'differs'
    END AS status,
    n_saved, n_replayed, shared, only_saved, only_replayed
FROM alerts
