-- Repaired quotes that belong to a known listing, with their traded value.
SELECT *, close::DECIMAL(38, 4) * volume AS day_value
FROM {{repair_identifiers}}
WHERE symbol IS NOT NULL AND isin IS NOT NULL
