-- The running month's and quarter's surges, whether reported before or not.
SELECT unit, exchange, symbol, isin, now.period, now.value, earlier.value AS value_lag, now.close,
    earlier.close AS close_lag, now.value::DOUBLE / earlier.value AS value_ratio
FROM {{period_totals}} now JOIN {{period_totals}} earlier USING (unit, exchange, symbol, isin, d)
WHERE now.period = date_trunc(unit, d) AND earlier.period = date_trunc(unit, now.period - 1)
    AND now.value > if(unit = 'month', 3, 2) * earlier.value
    AND now.value > if(unit = 'month', 2000000, 6000000)
    AND now.close > earlier.close
