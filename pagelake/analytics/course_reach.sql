-- What course_reach returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
names AS (
    SELECT course_url, course_name_mk AS usual_name FROM current_rows
    GROUP BY course_url, course_name_mk
    QUALIFY row_number() OVER (
        PARTITION BY course_url ORDER BY count(DISTINCT study_program_url) DESC, course_name_mk
    ) = 1
),
semesters AS (
    SELECT course_url, course_semester AS usual_semester FROM current_rows
    GROUP BY course_url, course_semester
    QUALIFY row_number() OVER (
        PARTITION BY course_url ORDER BY count(DISTINCT study_program_url) DESC, course_semester
    ) = 1
),
reach AS (
    SELECT
        course_url,
        count(DISTINCT study_program_url) AS programs,
        count(DISTINCT study_program_url) FILTER (course_type = 'MANDATORY') AS mandatory_programs
    FROM current_rows
    GROUP BY course_url
)
SELECT *, rank() OVER (ORDER BY programs DESC) AS reach_rank
FROM reach JOIN names USING (course_url) JOIN semesters USING (course_url)
