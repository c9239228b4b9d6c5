SELECT code, current_symbol, current_isin, n_entries > 1 AS ambiguous FROM {{crosswalk}}
