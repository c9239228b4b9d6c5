-- The daily watchlists of the table runs, taken in date order after the alerts of the table earlier.
-- The enclosing statement defines both. A topic is a label that a listing may get once in a month or quarter.
WITH RECURSIVE labels AS (
    SELECT run_date, exchange, symbol, isin, place, label, date_trunc(unit, run_date) AS since,
        [exchange, symbol, label, since::TEXT] AS topic,
        regexp_matches(symbol, 'ETF$|^(ADANI|RELIANCE|KOTHARI)') AS excluded
    FROM {{hits_on_run_dates}} JOIN (
        VALUES
            ('quarterly_surge', 1, '200% value over prior quarter', 'quarter'),
            ('twice_in_6_months', 2, '200% twice in 6 months', 'month')
    ) rules (screen, place, label, unit) USING (screen)
), fresh AS MATERIALIZED (
    FROM labels l ANTI JOIN earlier e
        ON e.exchange = l.exchange AND e.symbol = l.symbol AND e.isin = l.isin
        AND contains(e."filter", label) AND e.run_date >= since
), winners (run_date, isin, exchange, symbol, "filter", excluded, said) AS (
    SELECT DISTINCT '-infinity'::DATE, isin, '', '', '', true, []::TEXT[][] FROM fresh
    UNION ALL
    -- Each security's next day with a new topic goes to its preferred listing. An excluded one has said nothing.
    SELECT f.run_date, f.isin, f.exchange, f.symbol, string_agg(label, ', ' ORDER BY place), f.excluded,
        if(f.excluded, said, said || list(topic))
    FROM winners w JOIN fresh f ON f.isin = w.isin AND f.run_date > w.run_date AND NOT list_contains(said, topic)
    GROUP BY f.run_date, f.isin, f.exchange, f.symbol, f.excluded, said
    QUALIFY row_number() OVER (PARTITION BY f.isin ORDER BY f.run_date, f.exchange DESC, f.symbol DESC) = 1
)
SELECT run_date, isin, exchange, symbol, "filter", strftime(run_date, '%Y%m%d') AS date_str
FROM winners
WHERE NOT excluded
