SELECT exchange,
    try_strptime(file_name[:8], '%Y%m%d')::DATE AS date,
    if(exchange = 'NSE', symbol, sc_name) AS symbol,
    if(exchange = 'NSE', isin, sc_code) AS isin,
    if(exchange = 'NSE', series, if(sc_type = 'Q', 'EQ', sc_type)) AS series,
    TRY_CAST(regexp_extract(open, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 4)) AS open,
    TRY_CAST(regexp_extract(high, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 4)) AS high,
    TRY_CAST(regexp_extract(low, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 4)) AS low,
    TRY_CAST(regexp_extract(close, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 4)) AS close,
    TRY_CAST(regexp_extract(if(exchange = 'NSE', tottrdqty, no_of_shrs), '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT)
        AS volume
FROM legacy_quotes
WHERE exchange IN ('NSE', 'BSE') AND regexp_full_match(file_name, '[0-9]{8}\.csv') AND date IS NOT NULL
