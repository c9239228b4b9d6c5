WITH quoted AS (
    SELECT DISTINCT ON (alt_id) alt_id AS code, isin
    FROM {{cleaned_quotes}}
    WHERE exchange = 'BSE' AND isin IS NOT NULL
    ORDER BY date DESC, isin DESC
),
listed AS (
    SELECT DISTINCT ON (attr.value) attr.value AS code, isin
    FROM (SELECT name, isin, unnest(attrs) AS attr FROM company_directory)
    WHERE isin IS NOT NULL AND attr.label = 'bse'
    ORDER BY name DESC
)
SELECT code, coalesce(quoted.isin, listed.isin) AS isin,
    CASE WHEN quoted.isin IS NOT NULL THEN 'quotes' WHEN listed.isin IS NOT NULL THEN 'directory' ELSE 'none' END
        AS source,
    n_rows
FROM {{repair_audit}} LEFT JOIN quoted USING (code) LEFT JOIN listed USING (code)
WHERE outcome <> 'repaired'
