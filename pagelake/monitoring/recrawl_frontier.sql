-- What recrawl_frontier returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
latest_pages AS (
    SELECT * FROM course_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
candidates AS (
    SELECT
        course_url,
        if(len(split(course_url, '/')) > 4, split(course_url, '/')[4], '') AS faculty,
        CASE
            WHEN fetched_at IS NULL THEN 'never_fetched'
            WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN fetched_at < (SELECT max(fetched_at) FROM course_pages) - INTERVAL 168 HOUR
                THEN 'stale'
        END AS reason,
        count(DISTINCT study_program_url) AS programs,
        fetched_at AS last_fetched_at
    FROM current_rows LEFT JOIN latest_pages ON url = course_url
    GROUP BY course_url, fetched_at, status
)
SELECT
    *,
    row_number() OVER (PARTITION BY faculty ORDER BY programs DESC, course_url) AS queue_position
FROM candidates
WHERE reason IS NOT NULL
