SELECT period, ratio, value_floor, count(*) AS n_compared,
    count(*) FILTER (value > ratio * value_lag AND value > value_floor) AS n_hits,
    count(*) FILTER (value > ratio * value_lag AND value > value_floor AND close > close_lag) AS n_rising
FROM (
    SELECT *, unnest([500000, 2000000, 6000000, 20000000])::BIGINT AS value_floor
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS ratio FROM {{monthly_stats}} WHERE value_lag IS NOT NULL)
)
GROUP BY period, ratio, value_floor
