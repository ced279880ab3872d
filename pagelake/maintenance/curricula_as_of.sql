-- What curricula_as_of returns, stated plainly for DuckDB. The tests compare the two.
SELECT DISTINCT * EXCLUDE (row_id)
FROM stored_curricula
WHERE run_id IN (
    SELECT run_id FROM crawl_runs WHERE started_at <= TIMESTAMPTZ '2025-04-15 00:00:00+00'
)
QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
