-- The labels that the five screens give on the screened day.
SELECT exchange, symbol, isin, 1 AS place, '300% value over prior month' AS label FROM {{monthly_surge}}
UNION SELECT exchange, symbol, isin, 2, '200% value over prior quarter' FROM {{quarterly_surge}}
UNION SELECT exchange, symbol, isin, 3, '52 week high' FROM {{new_high}}
UNION SELECT exchange, symbol, isin, 4, '200% thrice in 12 months' FROM {{thrice_in_12_months}}
UNION SELECT exchange, symbol, isin, 5, '200% twice in 6 months' FROM {{twice_in_6_months}}
