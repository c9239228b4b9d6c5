SELECT * EXCLUDE (unit) FROM {{period_stats}} WHERE unit = 'month'
