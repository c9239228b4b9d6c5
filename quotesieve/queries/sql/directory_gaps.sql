SELECT DISTINCT ON (isin) isin, exchange, symbol, date AS last_date,
    coalesce(sum(day_value) OVER (PARTITION BY isin), 0) AS value
FROM {{listed_quotes}} ANTI JOIN company_directory USING (isin)
ORDER BY date DESC, exchange DESC, symbol DESC
