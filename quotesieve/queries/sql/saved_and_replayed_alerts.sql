-- Every saved and every replayed alert of the replayed days, with the list of its labels.
SELECT is_saved, run_date, exchange, symbol, isin,
    [label FOR label IN string_split(coalesce("filter", ''), ', ') IF label != ''] AS labels
FROM (
    SELECT true AS is_saved, * FROM alert_history WHERE run_date BETWEEN DATE '2024-06-10' AND {{screen_day}}
    UNION ALL BY NAME
    SELECT false AS is_saved, * FROM {{replay_watchlists}}
)
