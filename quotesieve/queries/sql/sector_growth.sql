WITH months AS (SELECT * FROM {{sector_turnover}} WHERE all_exchanges AND NOT all_periods),
grown AS (
    SELECT m.all_sectors, m.sector, m.period, m.value, m.value::DOUBLE / nullif(b.value, 0)::DOUBLE AS growth
    FROM months m LEFT JOIN months b
        ON m.all_sectors = b.all_sectors AND m.sector IS NOT DISTINCT FROM b.sector
        AND m.period = b.period + INTERVAL 1 MONTH
)
SELECT s.sector, period, s.value, s.value::DOUBLE / nullif(market.value, 0)::DOUBLE AS share, s.growth,
    market.growth AS market_growth
FROM grown s JOIN grown market USING (period)
WHERE market.all_sectors AND NOT s.all_sectors
