SELECT name, url, isin, attrs FROM company_directory
