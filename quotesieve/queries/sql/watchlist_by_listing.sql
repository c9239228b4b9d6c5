WITH rising_months AS (
    FROM {{period_totals}}
    WHERE unit = 'month' AND period >= date_trunc('month', d) - INTERVAL 6 MONTH
    WINDOW kept AS (PARTITION BY exchange, symbol, isin ORDER BY period)
    QUALIFY value > 2000000 AND value > 2 * lag(value) OVER kept AND close > lag(close) OVER kept
)
SELECT isin, exchange, symbol, string_agg(label, ', ' ORDER BY place) AS "filter",
    strftime({{screen_day}}, '%Y%m%d') AS date_str
FROM {{fresh_labels}}
LEFT JOIN (SELECT exchange, symbol, isin, count(*) AS n_rising FROM rising_months GROUP BY ALL)
    USING (exchange, symbol, isin)
WHERE place <= 3 OR (place = 5 AND n_rising >= 2)
GROUP BY isin, exchange, symbol
