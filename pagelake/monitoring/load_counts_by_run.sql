-- What load_counts_by_run returns, stated plainly for DuckDB. The tests compare the two.
WITH appended (table_name, run_id, key) AS (
    SELECT 'stored_programs', run_id, [study_program_url] FROM stored_programs
    UNION ALL
    SELECT 'stored_curricula', run_id, [study_program_url, course_url] FROM stored_curricula
    UNION ALL
    SELECT 'stored_courses', run_id, [course_url] FROM stored_courses
),
known AS (
    SELECT
        table_name, key, run_id AS run, min(run_id) OVER (PARTITION BY table_name, key) AS first_run
    FROM appended SEMI JOIN crawl_runs USING (run_id)
),
loads AS (
    SELECT
        run_id,
        unnest(['stored_programs', 'stored_curricula', 'stored_courses']) AS table_name,
        started_at
    FROM crawl_runs
)
SELECT
    run_id,
    table_name,
    started_at,
    count(*) FILTER (run = run_id) AS rows_appended,
    count(*) FILTER (run <= run_id) AS rows_total,
    count(DISTINCT key) FILTER (run = run_id) AS distinct_keys,
    count(DISTINCT key) FILTER (first_run = run_id) AS new_keys
FROM loads LEFT JOIN known USING (table_name)
GROUP BY run_id, table_name, started_at
