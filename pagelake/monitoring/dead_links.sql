-- What dead_links returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
verdicts AS (
    SELECT url, run_id, last(status ORDER BY started_at, attempt_id) AS verdict
    FROM fetch_log
    WHERE status IS NOT NULL
    GROUP BY ALL
),
final_series AS (
    SELECT * FROM verdicts
    QUALIFY bool_and(verdict = 404) OVER (PARTITION BY url ORDER BY run_id DESC)
)
SELECT
    url,
    count(*) AS dead_runs,
    min(run_id) AS dead_since_run_id,
    (SELECT max(started_at) FROM fetch_log WHERE fetch_log.url = dead.url AND status = 200)
        AS last_ok_at,
    (SELECT count(DISTINCT study_program_url) FROM current_rows WHERE course_url = dead.url)
        AS programs
FROM final_series dead
GROUP BY url
HAVING count(*) >= 2
