FROM (
    SELECT DISTINCT ON (isin) isin, exchange, symbol, string_agg(label, ', ' ORDER BY place) AS "filter",
        strftime({{screen_day}}, '%Y%m%d') AS date_str
    FROM {{fresh_labels}}
    WHERE place IN (2, 5)
    GROUP BY isin, exchange, symbol
    ORDER BY exchange DESC, symbol DESC
)
WHERE NOT regexp_matches(symbol, 'ETF$|^(ADANI|RELIANCE|KOTHARI)')
