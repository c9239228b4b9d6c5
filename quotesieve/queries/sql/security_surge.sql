SELECT root_isin, root_exchange, root_symbol, count(DISTINCT (exchange, symbol, isin)) AS n_listings,
    sum(coalesce(day_value, 0)) FILTER (date >= date_trunc('quarter', d)) AS value,
    sum(coalesce(day_value, 0)) FILTER (date < date_trunc('quarter', d)) AS value_lag
FROM {{screened_quotes}} JOIN {{security_lineage}} USING (exchange, symbol, isin)
WHERE date >= date_trunc('quarter', d) - INTERVAL 3 MONTH
GROUP BY root_isin, root_exchange, root_symbol
HAVING value > 2 * value_lag AND value > 6000000
