SELECT * EXCLUDE (unit)
FROM {{period_surges}}
ANTI JOIN (FROM {{silenced_listings}} WHERE screen = 'quarterly_surge') USING (exchange, symbol, isin)
WHERE unit = 'quarter'
