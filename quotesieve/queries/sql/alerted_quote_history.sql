WITH latest AS (SELECT * FROM alert_history WHERE run_date = (SELECT max(run_date) FROM alert_history))
SELECT exchange, symbol, isin, alt_id, date, open, high, low, close, volume, close::DECIMAL(38, 4) * volume AS value
FROM {{repair_identifiers}}
WHERE isin IN (SELECT isin FROM latest WHERE isin != 'ZZ0000000000')
    OR alt_id IN (SELECT isin FROM latest WHERE isin != 'ZZ0000000000')
    OR symbol IN (SELECT symbol FROM latest)
