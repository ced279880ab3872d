-- What compact_page_store returns, stated plainly for DuckDB. The tests compare the two.
WITH fetches AS (
    SELECT 1 AS hop, * FROM index_pages
    UNION SELECT 2, * FROM program_pages
    UNION SELECT 3, * FROM course_pages
)
SELECT
    hop,
    url,
    fetch_id,
    fetched_at,
    status,
    length(html)::INT AS html_length,
    count(*) OVER page AS fetches,
    max(fetched_at) FILTER (status = 200) OVER page AS last_ok_at
FROM fetches
WINDOW page AS (PARTITION BY hop, url)
QUALIFY row_number() OVER (page ORDER BY fetched_at DESC, fetch_id DESC) = 1
