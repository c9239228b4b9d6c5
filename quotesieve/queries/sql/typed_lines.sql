-- Every landed line with its date, its numbers and whether it is an equity.
SELECT *,
    CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.csv') THEN try_strptime(file_name[:8], '%Y%m%d')::DATE END
        AS date,
    coalesce(
        (src = 'NSE' AND sctysrs = 'EQ') OR (src = 'BSE' AND coalesce(sctysrs, '') NOT IN ('E', 'F', 'G', 'MT')), false
    ) AS is_equity,
    TRY_CAST(regexp_extract(opnpric, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 4)) AS open,
    TRY_CAST(regexp_extract(hghpric, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 4)) AS high,
    TRY_CAST(regexp_extract(lwpric, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 4)) AS low,
    TRY_CAST(regexp_extract(clspric, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(18, 4)) AS close,
    TRY_CAST(regexp_extract(ttltradgvol, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT) AS volume
FROM raw_quotes
