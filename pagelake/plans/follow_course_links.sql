-- What follow_course_links returns, stated plainly for DuckDB. The tests compare the two.
WITH latest_pages AS (
    SELECT * FROM course_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT DISTINCT
    item_id,
    study_program_url,
    'https://uni.example' || href AS course_url,
    fetch_id,
    status,
    length(html)::INT AS html_length,
    CASE WHEN status = 200 THEN 'ok' WHEN status <> 200 THEN 'http_status' ELSE 'missing_page' END
        AS outcome
FROM scraped_rows LEFT JOIN latest_pages ON url = 'https://uni.example' || href
WHERE href IS NOT NULL
