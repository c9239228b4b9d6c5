SELECT isin, count(*) AS n_rows, list_sort(list_distinct(list(exchange))) AS exchanges,
    count(DISTINCT symbol) AS n_symbols, max(exchange) AS kept_exchange
FROM saved_watchlist
WHERE isin IS NOT NULL
GROUP BY isin
HAVING count(*) > 1
