-- The listings about which a screen keeps quiet on the screened day, and the latest alert that causes it.
SELECT screen, exchange, symbol, isin, max(run_date) AS last_reported
FROM alert_history JOIN (
    VALUES
        ('monthly_surge', '300% value over prior month', 'month'),
        ('quarterly_surge', '200% value over prior quarter', 'quarter'),
        ('thrice_in_12_months', '200% thrice in 12 months', 'month'),
        ('thrice_in_12_months', '200% twice in 6 months', 'month'),
        ('twice_in_6_months', '200% twice in 6 months', 'month')
) rules (screen, label, unit) ON contains("filter", label)
WHERE run_date >= date_trunc(unit, {{screen_day}}) AND run_date < {{screen_day}}
GROUP BY ALL
