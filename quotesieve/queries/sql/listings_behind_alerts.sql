SELECT run_date, exchange, symbol, l.isin, first_date, last_date, count(*) FILTER (a.isin = l.isin) > 0 AS is_alerted
FROM alert_history a JOIN {{listing_lives}} l USING (exchange, symbol)
WHERE run_date BETWEEN first_date AND last_date
GROUP BY ALL
