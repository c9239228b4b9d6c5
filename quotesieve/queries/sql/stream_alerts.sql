WITH runs AS (SELECT DISTINCT date AS run_date FROM stored_quotes), earlier AS (FROM alert_history WHERE false)
FROM {{alerts_on_run_dates}}
