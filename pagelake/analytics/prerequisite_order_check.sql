-- What prerequisite_order_check returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
courses AS (
    SELECT * FROM stored_courses
    QUALIFY row_number() OVER (PARTITION BY course_url ORDER BY run_id DESC, row_id DESC) = 1
),
codes AS (
    SELECT DISTINCT
        course_url,
        unnest(regexp_extract_all(course_prerequisites, 'F23L[1-3][SW]\p{Nd}{3}')) AS code
    FROM courses
),
citations AS (
    SELECT *, regexp_replace(course_url, '[^/]*$', code) AS prerequisite_url FROM codes
),
schedule AS (
    SELECT study_program_url, course_url, min(course_semester) AS semester
    FROM current_rows
    GROUP BY ALL
)
SELECT
    course.study_program_url,
    course.course_url,
    prerequisite_url,
    course.semester AS course_semester,
    cited.semester AS prerequisite_semester,
    if(cited.semester IS NULL, 'not_offered', 'not_earlier') AS problem
FROM schedule course
JOIN citations ON citations.course_url = course.course_url AND prerequisite_url <> course.course_url
LEFT JOIN schedule cited
    ON cited.study_program_url = course.study_program_url AND cited.course_url = prerequisite_url
WHERE cited.semester IS NULL OR cited.semester >= course.semester
