WITH RECURSIVE keys AS (
    SELECT DISTINCT [isin, exchange, symbol] AS listing,
        unnest([
            if(isin <> 'ZZ0000000000', ['isin', isin], NULL),
            ['symbol', exchange, symbol],
            if(alt_id IS NOT NULL, ['code', exchange, alt_id], NULL)
        ]) AS key
    FROM (SELECT DISTINCT exchange, symbol, isin, alt_id FROM {{listed_quotes}})
),
links AS (SELECT DISTINCT a.listing, b.listing AS other FROM keys a JOIN keys b USING (key)),
reached AS (
    SELECT listing, other FROM links
    UNION SELECT reached.listing, links.other FROM reached JOIN links ON links.listing = reached.other
)
SELECT listing[2] AS exchange, listing[3] AS symbol, listing[1] AS isin,
    min(other)[1] AS root_isin, min(other)[2] AS root_exchange, min(other)[3] AS root_symbol, count(*) AS n_listings
FROM reached
GROUP BY listing
