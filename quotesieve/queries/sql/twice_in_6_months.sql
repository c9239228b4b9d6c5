SELECT * EXCLUDE (back)
FROM {{surge_counts}}
ANTI JOIN (FROM {{silenced_listings}} WHERE screen = 'twice_in_6_months') USING (exchange, symbol, isin)
WHERE back = 6 AND n_surges >= 2
