-- Every screen's hits on each run_date of the table runs, which the enclosing statement defines.
WITH quotes AS {{listed_quotes}},
-- Each listing's last thirteen months, as they looked on each run date.
months AS (
    SELECT run_date, exchange, symbol, isin,
        date_diff('month', date, run_date) AS months_ago, date_diff('quarter', date, run_date) AS quarters_ago,
        coalesce(sum(day_value), 0) AS value, max({'date': date, 'known': close IS NOT NULL, 'close': close}) AS latest,
        max(high) FILTER (date = run_date) AS high_today, max(high) FILTER (date >= run_date - 364) AS high_max
    FROM runs JOIN quotes ON date BETWEEN (date_trunc('month', run_date) - INTERVAL 12 MONTH)::DATE AND run_date
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(months_ago) OVER kept AS compared_with,
        value > 2000000 AND value > 2 * lag(value) OVER kept
            AND NOT isnan(latest.close::DOUBLE / lag(latest.close) OVER kept) AS doubled
    FROM months
    WINDOW kept AS (PARTITION BY run_date, exchange, symbol, isin ORDER BY months_ago DESC)
),
verdicts AS (
    SELECT run_date, exchange, symbol, isin,
        sum(value) FILTER (months_ago = 0) > greatest(2000000, 3 * sum(value) FILTER (months_ago = 1))
            AND (max(latest) FILTER (months_ago = 0)).close > (max(latest) FILTER (months_ago = 1)).close
            AS monthly_surge,
        sum(value) FILTER (quarters_ago = 0) > greatest(6000000, 2 * sum(value) FILTER (quarters_ago = 1))
            AND (max(latest) FILTER (quarters_ago = 0)).close > (max(latest) FILTER (quarters_ago = 1)).close
            AS quarterly_surge,
        max(high_today) = max(high_max) AS new_high,
        max(latest.date) = run_date AND count(*) FILTER (doubled) >= 3 AS thrice_in_12_months,
        max(latest.date) = run_date AND count(*) FILTER (doubled AND compared_with <= 6) >= 2 AS twice_in_6_months
    FROM compared
    GROUP BY run_date, exchange, symbol, isin
)
SELECT run_date, exchange, symbol, isin, screen
FROM verdicts
UNPIVOT (hit FOR screen IN (monthly_surge, quarterly_surge, new_high, thrice_in_12_months, twice_in_6_months))
WHERE hit
