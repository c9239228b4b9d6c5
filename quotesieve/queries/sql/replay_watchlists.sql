WITH runs AS (SELECT unnest(generate_series(DATE '2024-06-10', {{screen_day}}, INTERVAL 1 DAY))::DATE AS run_date),
earlier AS (FROM alert_history WHERE run_date < DATE '2024-06-10')
FROM {{alerts_on_run_dates}}
