-- What course_history returns, stated plainly for DuckDB. The tests compare the two.
WITH observations AS (
    SELECT
        *,
        [course_code, course_name_mk, course_name_en, course_professors, course_prerequisites,
            course_competence, course_content] AS fields
    FROM stored_courses JOIN crawl_runs USING (run_id)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY course_url, run_id)
),
compared AS (
    SELECT
        *,
        fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY course_url ORDER BY run_id) AS opens
    FROM observations
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY course_url ORDER BY run_id))::INT AS version_no
    FROM compared
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY course_url, version_no) AS runs_seen FROM numbered
)
SELECT
    course_url, version_no, course_code, course_name_mk, course_name_en, course_professors,
    course_prerequisites, course_competence, course_content,
    started_at AS valid_from,
    lead(started_at) OVER (PARTITION BY course_url ORDER BY version_no) AS valid_to,
    runs_seen
FROM counted
WHERE opens
