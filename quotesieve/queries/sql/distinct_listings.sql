SELECT symbol, isin, count(*) AS n_rows
FROM stored_quotes
WHERE symbol IN (SELECT symbol FROM saved_watchlist)
GROUP BY symbol, isin
