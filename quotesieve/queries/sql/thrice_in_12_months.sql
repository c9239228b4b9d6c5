SELECT * EXCLUDE (back)
FROM {{surge_counts}}
ANTI JOIN (FROM {{silenced_listings}} WHERE screen = 'thrice_in_12_months') USING (exchange, symbol, isin)
WHERE back = 12 AND n_surges >= 3
