WITH sectors AS (
    SELECT DISTINCT ON (isin) isin, [a.value FOR a IN attrs IF a.label = 'sector'][-1] AS sector
    FROM company_directory
    WHERE isin != 'ZZ0000000000'
    ORDER BY name DESC
),
quotes AS (
    SELECT *, date_trunc('month', date)::DATE AS period FROM {{repair_identifiers}} LEFT JOIN sectors USING (isin)
)
SELECT exchange, sector, period,
    grouping(exchange) = 1 AS all_exchanges, grouping(sector) = 1 AS all_sectors, grouping(period) = 1 AS all_periods,
    count(*) AS n_rows, count(DISTINCT isin) AS n_securities, coalesce(sum(volume), 0)::BIGINT AS volume,
    coalesce(sum(close::DECIMAL(38, 4) * volume), 0) AS value
FROM quotes
GROUP BY CUBE (exchange, sector, period)
HAVING count(*) > 0
