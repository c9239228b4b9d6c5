SELECT * EXCLUDE (unit)
FROM {{period_surges}}
ANTI JOIN (FROM {{silenced_listings}} WHERE screen = 'monthly_surge') USING (exchange, symbol, isin)
WHERE unit = 'month'
