-- What program_semester_plan returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
semesters AS (
    SELECT DISTINCT study_program_url, course_semester AS semester FROM current_rows
)
SELECT
    study_program_url,
    semester AS course_semester,
    count(DISTINCT course_url)
        FILTER (course_semester = semester AND course_type = 'MANDATORY') AS mandatory_courses,
    count(DISTINCT course_url)
        FILTER (course_semester = semester AND course_type = 'ELECTIVE') AS elective_courses,
    count(DISTINCT course_url)
        FILTER (course_semester <= semester AND course_type = 'MANDATORY') AS mandatory_so_far
FROM semesters JOIN current_rows USING (study_program_url)
GROUP BY study_program_url, semester
