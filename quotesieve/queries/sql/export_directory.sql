SELECT row_number() OVER (ORDER BY name) AS position, name, url, isin,
    [a.value FOR a IN attrs IF a.label = 'bse'][-1] AS bse,
    [a.value FOR a IN attrs IF a.label = 'nse'][-1] AS nse,
    [a.value FOR a IN attrs IF a.label = 'series'][-1] AS series,
    [a.value FOR a IN attrs IF a.label = 'sector'][-1] AS sector,
    coalesce(
        list_sort(list_distinct([a.label FOR a IN attrs IF a.label NOT IN ('bse', 'nse', 'series', 'sector')])), []
    ) AS other_labels
FROM company_directory
