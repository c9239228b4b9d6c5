SELECT count(*) AS n_rows, count(*) FILTER (symbol IS NULL OR isin IS NULL) AS n_unlisted,
    count(*) FILTER (isin = 'ZZ0000000000') AS n_placeholder, count(*) FILTER (alt_id IS NULL) AS n_without_code
FROM {{repair_identifiers}}
HAVING count(*) > 0
