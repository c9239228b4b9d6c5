WITH saved AS (
    SELECT *, try_strptime(date_str, '%Y%m%d')::DATE AS run_date
    FROM saved_watchlist
    WHERE regexp_full_match(date_str, '[0-9]{8}') AND run_date IS NOT NULL
)
FROM (FROM alert_history ANTI JOIN saved USING (run_date) UNION ALL BY NAME FROM saved)
WHERE run_date <> DATE '2024-08-28'
