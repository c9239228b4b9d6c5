WITH days AS (
    SELECT exchange, isin, date, coalesce(sum(day_value), 0) AS value, max(close) FILTER (close > 0) AS price
    FROM {{listed_quotes}}
    GROUP BY ALL
)
SELECT isin, date_trunc('month', date)::DATE AS period, sum(nse.value) AS nse_value, sum(bse.value) AS bse_value,
    count(nse.price - bse.price)::INT AS n_shared_days, max(abs(nse.price - bse.price)) AS max_gap,
    if(bse_value > nse_value, 'BSE', 'NSE') AS main_exchange
FROM (FROM days WHERE exchange = 'NSE') nse FULL JOIN (FROM days WHERE exchange = 'BSE') bse USING (isin, date)
GROUP BY isin, period
HAVING nse_value IS NOT NULL AND bse_value IS NOT NULL
