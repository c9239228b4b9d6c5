SELECT exchange, symbol, isin, date, open, high, low, close, volume
FROM {{screened_quotes}}
WHERE date >= d - 364
QUALIFY high = max(high) OVER (PARTITION BY exchange, symbol, isin) AND date = d
