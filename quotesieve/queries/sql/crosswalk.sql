-- Each scrip code of the latest new-layout BSE day, with its identity if it has just one.
WITH new_rows AS (SELECT * FROM {{cleaned_quotes}} WHERE exchange = 'BSE' AND NOT is_old)
SELECT alt_id AS code, count(*) AS n_entries,
    if(n_entries = 1, min(symbol), NULL) AS current_symbol, if(n_entries = 1, min(isin), NULL) AS current_isin
FROM (SELECT DISTINCT alt_id, symbol, isin FROM new_rows WHERE date = (SELECT max(date) FROM new_rows))
GROUP BY alt_id
