-- What check_catalog_rules returns, stated plainly for DuckDB. The tests compare the two.
WITH programs AS (
    SELECT count(*) OVER (PARTITION BY run_id, study_program_url) = 1 AS url_unique
    FROM stored_programs
),
curricula AS (
    SELECT
        study_program_duration BETWEEN 2 AND 4 AS duration_range,
        course_semester BETWEEN 1 AND 8 AS semester_range,
        course_semester <= 2 * study_program_duration::BIGINT AS semester_fits_duration,
        course_type IN ('MANDATORY', 'ELECTIVE') AS type_allowed,
        regexp_matches(course_code, '^F23L[1-3][SW]\p{Nd}{3}') AS code_pattern
    FROM stored_curricula
),
courses AS (
    SELECT
        regexp_matches(course_code, '^F23L[1-3][SW]\p{Nd}{3}') AS code_pattern,
        count(*) OVER (PARTITION BY run_id, course_url) = 1 AS url_unique,
        count(*) OVER (
            PARTITION BY
                run_id,
                course_code,
                if(len(split(course_url, '/')) > 4, split(course_url, '/')[4], '')
        ) = 1 AS code_unique
    FROM stored_courses
),
counts AS (
    SELECT
        'stored_programs' AS table_name, count(*) AS rows_checked, count(nullif(COLUMNS(*), true))
    FROM programs
    UNION ALL BY NAME
    SELECT
        'stored_curricula' AS table_name, count(*) AS rows_checked, count(nullif(COLUMNS(*), true))
    FROM curricula
    UNION ALL BY NAME
    SELECT
        'stored_courses' AS table_name, count(*) AS rows_checked, count(nullif(COLUMNS(*), true))
    FROM courses
)
SELECT table_name, rule, rows_checked, violations
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME rule VALUE violations
)
