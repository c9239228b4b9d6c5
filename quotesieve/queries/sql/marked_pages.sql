-- The pages that contain the marker of a company page.
SELECT url, lower(html) AS text
FROM site_pages
WHERE contains(html, (SELECT replace(identifier, '.', '') FROM page_selectors WHERE field = 'market_cap'))
