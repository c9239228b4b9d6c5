SELECT DISTINCT ON (src, tckrsymb, isin, date) src AS exchange, tckrsymb AS symbol, isin, date, fininstrmid AS alt_id,
    open, high, low, close, volume, landed_at, count(*) OVER (PARTITION BY src, tckrsymb, isin, date) AS n_versions
FROM {{typed_lines}}
WHERE is_equity AND date IS NOT NULL AND tckrsymb IS NOT NULL AND isin IS NOT NULL
ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, fininstrmid DESC NULLS LAST
