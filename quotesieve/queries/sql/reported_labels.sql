-- One row per listing, run date and label in the alert history.
SELECT DISTINCT exchange, symbol, isin, run_date, label
FROM alert_history JOIN (
    VALUES ('300% value over prior month'), ('200% value over prior quarter'), ('52 week high'),
        ('200% thrice in 12 months'), ('200% twice in 6 months')
) labels (label) ON contains("filter", label)
WHERE symbol IS NOT NULL AND isin IS NOT NULL
