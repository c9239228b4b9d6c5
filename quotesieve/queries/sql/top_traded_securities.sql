SELECT period, row_number() OVER (PARTITION BY period ORDER BY value DESC, isin)::INT AS place, isin, n_listings, value,
    value::DOUBLE / nullif(sum(value) OVER (PARTITION BY period), 0) AS share
FROM (SELECT period, isin, count(*) AS n_listings, sum(value) AS value FROM {{monthly_stats}} GROUP BY period, isin)
QUALIFY place <= 20
