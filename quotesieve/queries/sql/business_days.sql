-- The weekdays on which each exchange is open, over more years than any load reaches back.
FROM (
    SELECT exchange, unnest(generate_series(DATE '1990-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM (VALUES ('NSE'), ('BSE')) AS exchanges (exchange)
)
WHERE isodow(date) <= 5
EXCEPT SELECT exchange, date FROM exchange_holidays
