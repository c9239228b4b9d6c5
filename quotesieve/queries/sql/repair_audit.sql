SELECT q.isin AS code,
    CASE WHEN n_entries = 1 THEN 'repaired' WHEN n_entries > 1 THEN 'ambiguous' ELSE 'unmatched' END AS outcome,
    current_symbol AS symbol, current_isin AS isin, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    coalesce(sum(close::DECIMAL(38, 4) * volume), 0) AS value
FROM {{cleaned_quotes}} q LEFT JOIN {{crosswalk}} c ON q.isin = c.code
WHERE is_old AND q.isin IS NOT NULL
GROUP BY q.isin, n_entries, current_symbol, current_isin
