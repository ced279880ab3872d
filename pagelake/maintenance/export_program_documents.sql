-- What export_program_documents returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
courses AS (
    SELECT * FROM stored_courses
    QUALIFY row_number() OVER (PARTITION BY course_url ORDER BY run_id DESC, row_id DESC) = 1
)
SELECT
    study_program_url,
    arg_max(study_program_name, listed.row_id) AS study_program_name,
    arg_max(study_program_duration, listed.row_id) AS study_program_duration,
    list_sort(list(DISTINCT struct_pack(
        course_semester, course_type, listed.course_url, listed.course_code, listed.course_name_mk,
        course_name_en
    ))) AS courses
FROM current_rows listed LEFT JOIN courses USING (course_url)
GROUP BY study_program_url
