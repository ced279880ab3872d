-- What publish_wide_catalog returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
courses AS (
    SELECT * FROM stored_courses
    QUALIFY row_number() OVER (PARTITION BY course_url ORDER BY run_id DESC, row_id DESC) = 1
)
SELECT
    current_rows.* EXCLUDE (run_id),
    courses.run_id AS details_run_id,
    courses.course_code AS details_code,
    course_name_en, course_professors, course_prerequisites, course_competence, course_content
FROM current_rows LEFT JOIN courses USING (course_url)
