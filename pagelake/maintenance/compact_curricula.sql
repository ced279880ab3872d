-- What compact_curricula returns, stated plainly for DuckDB. The tests compare the two.
SELECT
    * EXCLUDE (row_id, run_id),
    min(run_id) AS first_run_id,
    max(run_id) AS last_run_id,
    count(DISTINCT run_id) AS runs,
    count(*) AS copies
FROM stored_curricula
GROUP BY ALL
