WITH priced AS (
    SELECT exchange, symbol, isin, date AS entry_date, max(close) AS entry_close,
        lead(entry_close, 5) OVER days / entry_close AS growth_5,
        lead(entry_close, 20) OVER days / entry_close AS growth_20,
        lead(entry_close, 60) OVER days / entry_close AS growth_60
    FROM {{listed_quotes}}
    WHERE close > 0
    GROUP BY exchange, symbol, isin, date
    WINDOW days AS (PARTITION BY exchange, symbol, isin ORDER BY date)
)
SELECT a.*, p.* EXCLUDE (exchange, symbol, isin)
FROM (
    SELECT DISTINCT run_date, exchange, symbol, isin FROM alert_history WHERE symbol IS NOT NULL AND isin IS NOT NULL
) a
ASOF LEFT JOIN priced p
    ON a.exchange = p.exchange AND a.symbol = p.symbol AND a.isin = p.isin AND a.run_date >= p.entry_date
