-- Period totals with the previous period's figures and the growth of each.
SELECT unit, exchange, symbol, isin, period, value, volume, close,
    lag(value) OVER periods AS value_lag, lag(volume) OVER periods AS volume_lag, lag(close) OVER periods AS close_lag,
    nullif(value::DOUBLE / value_lag, 'nan') AS value_ratio,
    nullif(volume::DOUBLE / volume_lag, 'nan') AS volume_ratio,
    nullif(close::DOUBLE / close_lag, 'nan') AS close_ratio
FROM {{period_totals}}
WINDOW periods AS (PARTITION BY unit, exchange, symbol, isin ORDER BY period)
