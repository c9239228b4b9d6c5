SELECT file_name,
    CASE
        WHEN date IS NULL THEN 'bad_file_name'
        WHEN NOT is_equity THEN 'not_equity'
        WHEN coalesce(tckrsymb, '') = '' OR coalesce(isin, '') = '' THEN 'no_identifier'
        WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'bad_number'
        WHEN least(open, high, low, close) < 0 OR volume < 0 OR least(open, close) < low OR greatest(open, close) > high
            THEN 'bad_range'
        ELSE 'ok'
    END AS verdict,
    count(*) AS n_rows,
    count(DISTINCT [src, tckrsymb, isin, fininstrmid, sctysrs, opnpric, hghpric, lwpric, clspric, ttltradgvol])
        AS n_distinct
FROM {{typed_lines}}
GROUP BY ALL
