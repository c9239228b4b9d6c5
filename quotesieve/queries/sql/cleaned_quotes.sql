-- Stored quotes without the '.0' of codes that were saved as floats.
SELECT * REPLACE (
        regexp_replace(isin, '^([0-9]+)\.0$', '\1') AS isin, regexp_replace(alt_id, '^([0-9]+)\.0$', '\1') AS alt_id
    ),
    exchange = 'BSE' AND alt_id IS NULL AS is_old
FROM stored_quotes
