SELECT exchange, symbol, isin, period, value, volume, close, close::DECIMAL(38, 4) * volume AS value_last_close,
    nullif(value::DOUBLE / lag(value) OVER quarters, 'nan') AS value_ratio,
    nullif(value_last_close::DOUBLE / lag(value_last_close) OVER quarters, 'nan') AS last_close_value_ratio,
    format('{:,}', volume) AS volume_text
FROM {{period_totals}}
WHERE unit = 'quarter'
WINDOW quarters AS (PARTITION BY exchange, symbol, isin ORDER BY period)
