-- What duplicate_keys returns, stated plainly for DuckDB. The tests compare the two.
WITH courses AS (
    SELECT
        *,
        [course_code, course_name_mk, course_name_en, course_url, course_professors,
            course_prerequisites, course_competence, course_content] AS content
    FROM stored_courses
),
keyed (key_name, run_id, url, key_value, row_id, content) AS (
    SELECT
        'study_program_url', run_id, study_program_url, study_program_url, row_id,
        [study_program_name, study_program_duration::TEXT]
    FROM stored_programs
    UNION ALL
    SELECT 'course_url', run_id, course_url, course_url, row_id, content FROM courses
    UNION ALL
    SELECT 'course_code', run_id, course_url, course_code, row_id, content FROM courses
)
SELECT
    key_name,
    run_id,
    if(len(split(url, '/')) > 4, split(url, '/')[4], '') AS faculty,
    key_value,
    count(*) AS row_count,
    count(DISTINCT content) AS variants,
    min(row_id) AS first_row_id
FROM keyed
GROUP BY ALL
HAVING row_count > 1
