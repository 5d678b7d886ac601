"""DuckDB reference queries for the crawl jobs expressible in SQL. Tests compare job output against them."""

PAGE_MANIFEST_SQL = """
WITH wanted AS (
    SELECT airline, page_no::INT AS page_no, if(page_no = 1, url, url || '/page/' || page_no || '/') AS url
    FROM (SELECT *, unnest(range(1, 367)) AS page_no FROM airlines)
)
SELECT wanted.*, count(DISTINCT page_id) AS fetches, max(fetched_at) AS last_fetched_at
FROM wanted LEFT JOIN review_pages ON review_pages.url = wanted.url AND html <> ''
GROUP BY ALL
"""
