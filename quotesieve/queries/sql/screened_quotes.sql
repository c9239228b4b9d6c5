-- The listed quotes up to the screened day, d.
SELECT * FROM (SELECT *, {{screen_day}} AS d FROM {{listed_quotes}}) WHERE date <= d
