WITH delivered AS {{normalize_quotes}},
sides AS (
    SELECT *, -1 AS side FROM stored_quotes SEMI JOIN delivered USING (exchange, date)
    UNION ALL BY NAME SELECT *, 1 AS side FROM delivered SEMI JOIN stored_quotes USING (exchange, date)
)
SELECT exchange, date, symbol, isin,
    CASE WHEN min(side) = 1 THEN 'added' WHEN max(side) = -1 THEN 'removed' ELSE 'changed' END AS change,
    count(*) FILTER (side = -1) AS n_stored,
    count(*) FILTER (side = 1) AS n_delivered,
    coalesce(sum(close::DECIMAL(38, 4) * volume * side), 0) AS value_change
FROM sides
GROUP BY exchange, date, symbol, isin
HAVING list_sort(list((open, high, low, close, volume)) FILTER (side = -1))
    IS DISTINCT FROM list_sort(list((open, high, low, close, volume)) FILTER (side = 1))
