-- What unstored_fetches returns, stated plainly for DuckDB. The tests compare the two.
WITH last_run AS (
    SELECT run_id, started_at AS run_start FROM crawl_runs ORDER BY run_id DESC LIMIT 1
),
fetches AS (
    FROM index_pages UNION ALL FROM program_pages UNION ALL FROM course_pages
)
SELECT url, max(started_at) AS last_logged_at, max(fetched_at) AS last_stored_at
FROM fetch_log JOIN last_run USING (run_id) LEFT JOIN fetches USING (url)
WHERE fetch_log.status = 200
GROUP BY url
HAVING count(*) FILTER (fetched_at >= run_start) = 0
