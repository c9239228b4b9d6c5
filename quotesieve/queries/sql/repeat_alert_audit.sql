WITH reported AS {{reported_labels}}
SELECT exchange, symbol, isin, later.run_date, later.label, max(earlier.run_date) AS blocked_by
FROM reported later JOIN reported earlier USING (exchange, symbol, isin)
WHERE later.label <> '52 week high'
    AND (
        earlier.label = later.label
        OR [earlier.label, later.label] = ['200% twice in 6 months', '200% thrice in 12 months']
    )
    AND earlier.run_date < later.run_date
    AND earlier.run_date
        >= date_trunc(if(later.label = '200% value over prior quarter', 'quarter', 'month'), later.run_date)
GROUP BY ALL
