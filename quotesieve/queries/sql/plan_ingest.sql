WITH missing AS (
    SELECT * FROM {{business_days}} EXCEPT SELECT exchange, date FROM stored_quotes
),
planned AS (
    SELECT 'two_years' AS mode, * FROM missing WHERE date >= DATE '2022-09-13'
    UNION ALL SELECT 'last_weeks', * FROM missing WHERE date >= DATE '2024-07-19'
    UNION ALL SELECT 'update', * FROM missing m
    WHERE date >= coalesce((SELECT max(date) + 1 FROM stored_quotes s WHERE s.exchange = m.exchange), DATE '2022-09-13')
)
SELECT *,
    'https://files.example/' || lower(exchange) || strftime(date, '/%Y%m%d.csv')
        || if(exchange = 'NSE', '.zip', '') AS url
FROM planned
WHERE date <= DATE '2024-09-13'
