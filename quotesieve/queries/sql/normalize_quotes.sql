SELECT tckrsymb AS symbol, isin, fininstrmid AS alt_id, src AS exchange, date, open, high, low, close, volume,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, strftime(date, '%Y%m') AS ym
FROM {{typed_lines}}
WHERE is_equity AND date IS NOT NULL
