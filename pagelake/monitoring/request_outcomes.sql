-- What request_outcomes returns, stated plainly for DuckDB. The tests compare the two.
WITH requests AS (
    SELECT
        *,
        count(*) OVER request AS logged,
        sum(coalesce(elapsed_ms, 0)) OVER request AS total_ms
    FROM (SELECT DISTINCT * FROM fetch_log)
    WINDOW request AS (PARTITION BY run_id, request_id)
    QUALIFY row_number() OVER (request ORDER BY attempt_no DESC, attempt_id DESC) = 1
)
SELECT
    run_id,
    CASE
        WHEN status = 200 THEN 'ok'
        WHEN status IS NOT NULL THEN 'http_status'
        WHEN error_kind IS NULL OR error_kind NOT IN ('timeout', 'client_error') THEN 'fatal'
        WHEN attempt_no >= max_attempts THEN 'exhausted'
        ELSE 'unfinished'
    END AS outcome,
    count(*) AS requests,
    count(*) FILTER (attempt_no > 1) AS retried,
    sum(logged)::BIGINT AS attempts,
    sum(total_ms)::BIGINT AS elapsed_ms
FROM requests LEFT JOIN crawl_runs USING (run_id)
GROUP BY ALL
