WITH lives AS {{listing_lives}}
SELECT *, (last_date - first_date + 1)::INT AS n_days
FROM (
    SELECT a.symbol, a.exchange AS exchange_a, a.isin AS isin_a, b.exchange AS exchange_b, b.isin AS isin_b,
        greatest(a.first_date, b.first_date) AS first_date, least(a.last_date, b.last_date) AS last_date
    FROM lives a JOIN lives b ON a.symbol = b.symbol AND a.isin < b.isin
)
WHERE first_date <= last_date
