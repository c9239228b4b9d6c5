SELECT exchange, symbol, isin, date, high, peak.high AS high_max, peak.date AS high_date,
    high::DOUBLE / nullif(peak.high, 0) AS share_of_high
FROM (
    SELECT *, max({'high': high, 'date': date}) OVER (
        PARTITION BY exchange, symbol, isin ORDER BY date RANGE INTERVAL 364 DAY PRECEDING
    ) AS peak
    FROM (SELECT exchange, symbol, isin, date, max(high) AS high FROM {{listed_quotes}} GROUP BY ALL)
    WHERE high IS NOT NULL
)
