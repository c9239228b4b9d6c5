WITH located AS (
    SELECT isin, symbol,
        (SELECT url FROM company_directory d WHERE d.isin = c.isin ORDER BY name DESC LIMIT 1) AS listed,
        (
            SELECT url FROM search_results
            WHERE term = '"' || isin || '" ' || symbol || ' site:https://www.tickerfolio.example/market/sharequotes/'
                AND rank <= 5 AND length(url) > 52
            ORDER BY rank, url LIMIT 1
        ) AS found
    FROM {{watchlist_companies}} c
)
SELECT isin, symbol, coalesce(listed, found) AS url,
    CASE WHEN listed IS NOT NULL THEN 'directory' WHEN found IS NOT NULL THEN 'search' ELSE 'none' END AS source,
    coalesce(contains(text, lower(symbol)) OR contains(text, lower(isin)), false) AS valid
FROM located LEFT JOIN {{marked_pages}} p ON p.url = coalesce(listed, found)
