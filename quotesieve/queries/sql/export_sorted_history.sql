SELECT row_number() OVER (
        ORDER BY exchange, symbol, isin, date,
            close NULLS FIRST, volume NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST
    ) AS position,
    exchange, symbol, isin, date, open, high, low, close, volume
FROM {{listed_quotes}}
