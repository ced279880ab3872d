-- What catalog_rollup returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
listings AS (
    SELECT
        *,
        if(len(split(study_program_url, '/')) > 4, split(study_program_url, '/')[4], '') AS faculty
    FROM current_rows
)
SELECT
    (3 - grouping(faculty) - grouping(study_program_duration) - grouping(course_type))::INT
        AS depth,
    faculty,
    study_program_duration,
    course_type,
    count(*) AS listings,
    count(DISTINCT study_program_url) AS programs,
    count(DISTINCT course_url) AS courses
FROM listings
GROUP BY ROLLUP (faculty, study_program_duration, course_type)
HAVING count(*) > 0
