WITH attempts AS (
    SELECT isin, symbol, unnest([1, 2, 3, 4]) AS attempt, unnest(['both', 'symbol', 'isin', 'neither']) AS mode
    FROM {{watchlist_companies}}
),
successes AS (
    SELECT DISTINCT ON (isin, symbol) isin, symbol, mode, url
    FROM attempts
    JOIN search_results ON term = if(mode IN ('both', 'symbol'), '"' || symbol || '"', symbol)
        || ' ' || if(mode IN ('both', 'isin'), '"' || isin || '"', isin)
        || ' site:https://www.tickerfolio.example/market/sharequotes/'
    JOIN {{marked_pages}} USING (url)
    WHERE rank = 1 AND (contains(text, lower(symbol)) OR contains(text, lower(isin)))
    ORDER BY attempt, url
)
FROM {{watchlist_companies}} LEFT JOIN successes USING (isin, symbol)
