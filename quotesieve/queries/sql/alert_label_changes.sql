WITH sides AS MATERIALIZED {{saved_and_replayed_alerts}},
saved AS (SELECT run_date, exchange, symbol, isin, unnest(labels) AS label FROM sides WHERE is_saved),
replayed AS (SELECT run_date, exchange, symbol, isin, unnest(labels) AS label FROM sides WHERE NOT is_saved)
SELECT *, 'kept' AS change FROM (FROM saved INTERSECT ALL FROM replayed)
UNION ALL SELECT *, 'withdrawn' FROM (FROM saved EXCEPT ALL FROM replayed)
UNION ALL SELECT *, 'added' FROM (FROM replayed EXCEPT ALL FROM saved)
