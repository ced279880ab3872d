-- What broken_link_repairs returns, stated plainly for DuckDB. The tests compare the two.
WITH working AS (
    SELECT url FROM course_pages
    GROUP BY url
    HAVING last(status ORDER BY fetched_at, fetch_id) = 200
)
SELECT
    'https://uni.example' || href AS course_url,
    'https://uni.example' || rtrim(regexp_extract(href, '^(?:https?://[^/]*)?([^?#]*)', 1), '/')
        AS repaired_url,
    count(DISTINCT study_program_url) AS programs
FROM scraped_rows
WHERE course_url NOT IN (FROM working) AND repaired_url IN (FROM working)
GROUP BY ALL
