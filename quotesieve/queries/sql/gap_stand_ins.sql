SELECT *, (last_date - first_date + 1)::INT AS n_days
FROM (
    SELECT g.exchange, symbol, g.isin, last_seen, resumed, l.exchange AS other_exchange, l.isin AS other_isin,
        greatest(last_seen + 1, l.first_date) AS first_date, least(resumed - 1, l.last_date) AS last_date
    FROM {{listing_gaps}} g JOIN {{listing_lives}} l USING (symbol)
    WHERE g.exchange != l.exchange OR g.isin != l.isin
)
WHERE first_date <= last_date
