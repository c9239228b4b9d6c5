WITH attempts AS (
    SELECT isin, symbol, generate_subscripts(terms, 1)::INT AS attempt, unnest(terms) AS term
    FROM (SELECT *, [isin] || [symbol[:n] FOR n IN range(length(symbol), 3, -1)] AS terms FROM {{watchlist_companies}})
),
successes AS (
    SELECT DISTINCT ON (isin, symbol) isin, symbol, attempt, term, url
    FROM attempts JOIN search_results USING (term) JOIN {{marked_pages}} USING (url)
    WHERE rank = 1
    ORDER BY attempt, url
)
FROM {{watchlist_companies}} LEFT JOIN successes USING (isin, symbol)
