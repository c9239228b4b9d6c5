-- Each listing from its earliest date through its latest.
SELECT exchange, symbol, isin, min(date) AS first_date, max(date) AS last_date FROM {{listed_quotes}} GROUP BY ALL
