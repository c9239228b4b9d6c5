SELECT if(is_old, current_symbol, q.symbol) AS symbol, if(is_old, current_isin, q.isin) AS isin,
    if(is_old, q.isin, q.alt_id) AS alt_id, exchange, date, open, high, low, close, volume,
    quarter(date)::INT AS quarter
FROM {{cleaned_quotes}} q LEFT JOIN {{crosswalk}} ON q.isin = code
