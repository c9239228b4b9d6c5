SELECT DISTINCT ON (exchange, symbol, isin) exchange, symbol, isin, date AS last_date, high_max, high_date,
    high_date = date AS at_high
FROM {{rolling_highs}}
ORDER BY date DESC
