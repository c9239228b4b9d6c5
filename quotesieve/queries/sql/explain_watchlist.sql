WITH hits AS (
    SELECT exchange, symbol, isin, 'quarterly_surge' AS screen FROM {{period_surges}} WHERE unit = 'quarter'
    UNION SELECT exchange, symbol, isin, 'twice_in_6_months' FROM {{surge_counts}} WHERE back = 6 AND n_surges >= 2
)
SELECT exchange, symbol, isin, screen,
    CASE
        WHEN last_reported IS NOT NULL THEN 'already_reported'
        WHEN [exchange, symbol] < max([exchange, symbol]) FILTER (last_reported IS NULL) OVER (PARTITION BY isin)
            THEN 'other_listing_preferred'
        WHEN regexp_matches(symbol, 'ETF$|^(ADANI|RELIANCE|KOTHARI)') THEN 'symbol_excluded'
        ELSE 'reported'
    END AS outcome,
    last_reported
FROM hits LEFT JOIN {{silenced_listings}} USING (screen, exchange, symbol, isin)
