-- The screened day's quotes with their listing's number of monthly surges, looking back 6 and 12 months.
WITH months AS (
    SELECT *, lag(value) OVER kept AS value_lag, lag(close) OVER kept AS close_lag
    FROM (SELECT *, unnest([6, 12]) AS back FROM {{period_totals}})
    WHERE unit = 'month' AND period >= date_trunc('month', d) - to_months(back)
    WINDOW kept AS (PARTITION BY back, exchange, symbol, isin ORDER BY period)
),
counts AS (
    SELECT back, exchange, symbol, isin, count(*)::INT AS n_surges
    FROM months
    WHERE value > 2000000 AND value > 2 * value_lag AND NOT isnan(close::DOUBLE / close_lag)
    GROUP BY ALL
)
SELECT back, exchange, symbol, isin, date, open, high, low, close, volume, n_surges
FROM {{screened_quotes}} JOIN counts USING (exchange, symbol, isin)
WHERE date = d
