SELECT url, strlen(html)::BIGINT AS n_bytes,
    (SELECT count(DISTINCT name) FROM company_links l WHERE l.url = p.url) AS n_link_names,
    (SELECT count(DISTINCT term) FROM search_results s WHERE s.url = p.url) AS n_search_terms,
    (SELECT count(*) FROM company_directory d WHERE d.url = p.url) AS n_entries,
    contains(html, (SELECT arg_max_null(isin, name) FROM company_directory d WHERE d.url = p.url)) AS shows_isin
FROM site_pages p
