-- Totals per listing and month or quarter, up to the screened day, d.
SELECT exchange, symbol, isin, unit, date_trunc(unit, date)::DATE AS period, d,
    coalesce(sum(day_value), 0) AS value, coalesce(sum(volume), 0)::BIGINT AS volume,
    first(close ORDER BY date DESC, close DESC NULLS LAST) AS close
FROM (SELECT *, unnest(['month', 'quarter']) AS unit FROM {{screened_quotes}})
GROUP BY ALL
