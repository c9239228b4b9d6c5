SELECT portfolio, arg_max(wealth, date) AS final_wealth, min(share_of_peak) AS least_share_of_peak,
    count(*) FILTER (n_moves > 0) AS n_days_invested, avg(n_moves) FILTER (n_moves > 0) AS mean_moves
FROM {{backtest_screens}}
GROUP BY portfolio
