WITH pairs AS (
    SELECT exchange, symbol, isin, date AS last_seen,
        lead(date) OVER (PARTITION BY exchange, symbol, isin ORDER BY date) AS resumed
    FROM (SELECT DISTINCT exchange, symbol, isin, date FROM {{listed_quotes}})
)
SELECT pairs.*, count(*)::INT AS n_missed
FROM pairs JOIN (SELECT DISTINCT exchange, date FROM stored_quotes) days
    ON days.exchange = pairs.exchange AND days.date > last_seen AND days.date < resumed
GROUP BY ALL
HAVING count(*) >= 20
