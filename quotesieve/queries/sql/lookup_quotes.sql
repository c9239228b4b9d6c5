SELECT exchange, symbol, isin, alt_id, date, open, high, low, close, volume, close::DECIMAL(38, 4) * volume AS value
FROM {{repair_identifiers}}
WHERE year(date) = 2024 AND quarter = 2 AND (
    isin IN (SELECT isin FROM saved_watchlist)
    OR alt_id IN (SELECT isin FROM saved_watchlist)
    OR symbol IN (SELECT symbol FROM saved_watchlist)
)
