"""DuckDB SQL versions of the perfume queries that do not require HTML parsing."""

FETCH_FAILURE_REPORT = """
SELECT fetch_id, url, layout, status_code FROM product_pages WHERE status_code IS DISTINCT FROM 200"""

CRAWL_BACKLOG = """
SELECT url, first_entry_id, times_listed, count(fetch_id) AS attempts,
       first(status_code ORDER BY fetched_at DESC, fetch_id DESC) AS last_status_code
FROM (SELECT url, min(entry_id) AS first_entry_id, count(*) AS times_listed FROM crawl_list GROUP BY url)
LEFT JOIN product_pages USING (url)
WHERE url NOT IN (SELECT url FROM product_pages WHERE status_code = 200)
GROUP BY ALL"""

CRAWL_AUDIT = """
SELECT url,
       CASE WHEN fetch_id IS NULL THEN 'listed' WHEN times_listed IS NULL THEN 'fetched' ELSE 'both' END AS found_in,
       fetch_id, status_code, first_entry_id, times_listed
FROM product_pages
FULL JOIN (SELECT url, min(entry_id) AS first_entry_id, count(*) AS times_listed FROM crawl_list GROUP BY url)
USING (url)"""
