WITH delivered AS {{normalize_quotes}}
SELECT exchange, date, action, count(*) AS n_rows, coalesce(sum(volume), 0)::BIGINT AS volume,
    coalesce(sum(close::DECIMAL(38, 4) * volume), 0) AS value
FROM (
    SELECT *, 'kept' AS action FROM stored_quotes ANTI JOIN delivered USING (exchange, date)
    UNION ALL BY NAME SELECT *, 'replaced' AS action FROM delivered SEMI JOIN stored_quotes USING (exchange, date)
    UNION ALL BY NAME SELECT *, 'added' AS action FROM delivered ANTI JOIN stored_quotes USING (exchange, date)
)
GROUP BY exchange, date, action
