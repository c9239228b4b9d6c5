-- The companies on the saved watchlist.
SELECT DISTINCT isin, symbol FROM saved_watchlist WHERE isin IS NOT NULL AND symbol IS NOT NULL
