SELECT symbol, isin, alt_id, exchange, date, open, high, low, close, volume, source
FROM (
    SELECT *, 'stored' AS source, 1 AS place FROM stored_quotes
    UNION ALL BY NAME SELECT *, 'new' AS source, 2 AS place FROM {{normalize_quotes}}
    UNION ALL BY NAME SELECT *, 'legacy' AS source, 3 AS place FROM {{normalize_legacy_quotes}} WHERE series = 'EQ'
)
QUALIFY place = min(place) OVER (PARTITION BY exchange, date)
