SELECT exchange, symbol, isin, label, min(run_date) AS first_run, max(run_date) AS last_run, count(*) AS n_runs,
    bool_or(month(run_date) = 8) AS is_month
FROM {{reported_labels}}
WHERE run_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-29'
GROUP BY exchange, symbol, isin, label
