-- What curriculum_changes returns, stated plainly for DuckDB. The tests compare the two.
WITH placements AS (
    SELECT
        study_program_url,
        run_id,
        course_url,
        list_sort(list(DISTINCT course_semester || ':' || course_type)) AS placed
    FROM stored_curricula
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(run_id) OVER (PARTITION BY study_program_url ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT study_program_url, run_id FROM stored_curricula)
    QUALIFY previous_run_id IS NOT NULL
),
earlier AS (
    SELECT steps.*, course_url, placed
    FROM steps JOIN placements USING (study_program_url)
    WHERE placements.run_id = previous_run_id
),
later AS (
    SELECT * FROM steps JOIN placements USING (study_program_url, run_id)
)
SELECT
    study_program_url,
    run_id,
    course_url,
    previous_run_id,
    CASE
        WHEN earlier.placed IS NULL THEN 'added'
        WHEN later.placed IS NULL THEN 'removed'
        ELSE 'moved'
    END AS change_kind,
    coalesce(earlier.placed, []) AS placements_before,
    coalesce(later.placed, []) AS placements_after
FROM earlier FULL JOIN later USING (study_program_url, run_id, previous_run_id, course_url)
WHERE earlier.placed IS DISTINCT FROM later.placed
