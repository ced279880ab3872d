-- What redundant_requests returns, stated plainly for DuckDB. The tests compare the two.
WITH attempts AS (
    SELECT
        *,
        first(request_id) OVER (PARTITION BY run_id, url ORDER BY started_at, attempt_id)
            AS first_id
    FROM (SELECT DISTINCT * FROM fetch_log)
)
SELECT
    run_id,
    url,
    count(DISTINCT request_id) AS requests,
    count(*) AS attempts,
    first_id AS first_request_id,
    coalesce(sum(body_bytes) FILTER (request_id <> first_id), 0)::BIGINT AS wasted_bytes,
    coalesce(sum(elapsed_ms) FILTER (request_id <> first_id), 0)::BIGINT AS wasted_ms
FROM attempts
GROUP BY run_id, url, first_id
HAVING requests > 1
