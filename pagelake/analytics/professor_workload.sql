-- What professor_workload returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
courses AS (
    SELECT * FROM stored_courses
    QUALIFY row_number() OVER (PARTITION BY course_url ORDER BY run_id DESC, row_id DESC) = 1
),
pieces AS (
    SELECT course_url, unnest(split(course_professors, ',')) AS piece FROM courses
),
teaching AS (
    SELECT DISTINCT
        course_url,
        regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS professor
    FROM pieces
    WHERE professor <> ''
),
totals AS (
    SELECT
        professor,
        count(*) AS courses,
        count(*) FILTER (team_size = 1) AS sole_courses,
        sum(1 / team_size) AS course_share
    FROM (SELECT *, count(*) OVER (PARTITION BY course_url) AS team_size FROM teaching)
    GROUP BY professor
),
reach AS (
    SELECT professor, count(DISTINCT study_program_url) AS programs
    FROM teaching LEFT JOIN current_rows USING (course_url)
    GROUP BY professor
)
SELECT * FROM totals JOIN reach USING (professor)
