SELECT exchange, date, count(*) AS n_before, date < DATE '2023-02-17' AS expired, if(expired, 0, count(*)) AS n_after
FROM stored_quotes
GROUP BY exchange, date
