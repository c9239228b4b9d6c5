WITH lives AS (
    SELECT exchange, symbol, isin, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days
    FROM {{listed_quotes}}
    GROUP BY ALL
)
SELECT *,
    (
        SELECT b.symbol FROM lives b
        WHERE b.exchange = a.exchange AND b.isin = a.isin AND b.first_date > a.last_date AND b.isin <> 'ZZ0000000000'
        ORDER BY b.first_date, b.symbol LIMIT 1
    ) AS next_symbol,
    (
        SELECT b.isin FROM lives b
        WHERE b.exchange = a.exchange AND b.symbol = a.symbol AND b.first_date > a.last_date
        ORDER BY b.first_date, b.isin LIMIT 1
    ) AS next_isin
FROM lives a
