SELECT exchange, symbol, isin, date AS last_seen, date + 31 AS silent_on, max(close) AS last_close
FROM {{listed_quotes}}
GROUP BY exchange, symbol, isin, date
QUALIFY silent_on <= coalesce(
    lead(date) OVER (PARTITION BY exchange, symbol, isin ORDER BY date), (SELECT max(date) FROM stored_quotes)
)
