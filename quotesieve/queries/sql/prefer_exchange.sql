SELECT DISTINCT ON (isin) *
FROM saved_watchlist
WHERE isin IS NOT NULL
ORDER BY exchange DESC NULLS LAST, symbol DESC NULLS LAST, date_str DESC NULLS LAST, "filter" DESC NULLS LAST
