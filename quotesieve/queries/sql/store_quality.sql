SELECT exchange, date, count(*) AS n_rows,
    count(*) FILTER (symbol IS NULL OR isin IS NULL) AS n_no_key,
    count(*) FILTER (close IS NULL OR volume IS NULL) AS n_no_value,
    count(*) FILTER (high < low OR close < low OR close > high) AS n_bad_range,
    n_rows - n_no_key - count(DISTINCT (symbol, isin)) FILTER (symbol IS NOT NULL AND isin IS NOT NULL) AS n_surplus
FROM stored_quotes
GROUP BY exchange, date
