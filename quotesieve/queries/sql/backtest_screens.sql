WITH hits AS {{daily_screen_hits}},
moves AS (
    SELECT exchange, symbol, isin, date,
        max(close)::DOUBLE / lag(max(close)::DOUBLE) OVER (PARTITION BY exchange, symbol, isin ORDER BY date) AS move
    FROM {{listed_quotes}}
    WHERE close > 0
    GROUP BY exchange, symbol, isin, date
),
held AS (
    SELECT 'market' AS portfolio, * FROM moves
    UNION
    SELECT screen, moves.* FROM moves JOIN hits USING (exchange, symbol, isin) WHERE date - run_date BETWEEN 1 AND 30
),
calendar AS (
    SELECT DISTINCT date, unnest(
        ['market', 'monthly_surge', 'quarterly_surge', 'new_high', 'thrice_in_12_months', 'twice_in_6_months']
    ) AS portfolio
    FROM stored_quotes
),
days AS (
    SELECT portfolio, date, count(move) AS n_moves, coalesce(avg(move), 1) AS growth,
        product(growth) OVER (PARTITION BY portfolio ORDER BY date) AS wealth
    FROM calendar LEFT JOIN held USING (portfolio, date)
    GROUP BY portfolio, date
)
SELECT *, wealth / greatest(max(wealth) OVER (PARTITION BY portfolio ORDER BY date), 1) AS share_of_peak FROM days
