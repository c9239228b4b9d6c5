SELECT exchange, date, count(*) AS n_rows, coalesce(sum(volume), 0)::BIGINT AS volume,
    coalesce(sum(close::DECIMAL(38, 4) * volume), 0) AS value
FROM {{normalize_quotes}} SEMI JOIN {{business_days}} USING (exchange, date)
WHERE date BETWEEN DATE '2022-10-03' AND DATE '2024-10-03'
GROUP BY exchange, date
