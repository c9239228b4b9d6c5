WITH due AS (
    SELECT * FROM {{business_days}} WHERE date BETWEEN DATE '2024-07-04' AND DATE '2024-10-03'
    EXCEPT SELECT exchange, date FROM stored_quotes
)
SELECT exchange, date, action, count(*) AS n_rows, coalesce(sum(volume), 0)::BIGINT AS volume,
    coalesce(sum(close::DECIMAL(38, 4) * volume), 0) AS value
FROM (
    SELECT *, 'kept' AS action FROM stored_quotes
    UNION ALL BY NAME SELECT *, 'added' AS action FROM {{normalize_quotes}} SEMI JOIN due USING (exchange, date)
)
GROUP BY exchange, date, action
