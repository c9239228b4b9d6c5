WITH runs AS (SELECT DISTINCT date AS run_date FROM stored_quotes)
FROM {{hits_on_run_dates}}
