-- What publish_consistent_catalog returns, stated plainly for DuckDB. The tests compare the two.
WITH programs AS (
    SELECT DISTINCT
        * EXCLUDE (row_id),
        regexp_extract(study_program_url, '^(?:[^/]*/){3}([^/]*)/', 1) AS faculty
    FROM stored_programs
),
curricula AS (
    SELECT DISTINCT
        * EXCLUDE (row_id),
        regexp_extract(study_program_url, '^(?:[^/]*/){3}([^/]*)/', 1) AS faculty,
        EXISTS (
            FROM stored_courses c
            WHERE c.run_id = listing.run_id AND c.course_url = listing.course_url
        ) AS has_course
    FROM stored_curricula listing
),
courses AS (SELECT DISTINCT * EXCLUDE (row_id) FROM stored_courses),
program_loads AS (
    SELECT
        faculty,
        run_id,
        list_sort(list(DISTINCT study_program_url)) AS indexed,
        count(*) AS program_rows
    FROM programs
    GROUP BY ALL
),
curriculum_loads AS (
    SELECT
        faculty,
        run_id,
        list_sort(list(DISTINCT study_program_url)) AS described,
        count(DISTINCT course_url) AS listed,
        count(DISTINCT course_url) FILTER (has_course) AS found,
        count(*) FILTER (has_course) AS curriculum_rows,
        count(*) FILTER (NOT has_course) AS quarantined_rows
    FROM curricula
    GROUP BY ALL
),
course_loads AS (
    SELECT faculty, run_id, count(*) AS course_rows
    FROM (SELECT DISTINCT faculty, run_id, course_url FROM curricula)
    JOIN courses USING (run_id, course_url)
    GROUP BY ALL
),
loads AS (
    SELECT *
    FROM program_loads
    FULL JOIN curriculum_loads USING (faculty, run_id)
    LEFT JOIN course_loads USING (faculty, run_id)
),
published AS (
    SELECT * FROM loads
    WHERE indexed = described AND 100 * found >= 75 * listed
    QUALIFY run_id = max(run_id) OVER (PARTITION BY faculty)
)
SELECT
    faculty,
    latest_run_id,
    run_id AS published_run_id,
    coalesce(program_rows, 0) AS program_rows,
    coalesce(curriculum_rows, 0) AS curriculum_rows,
    coalesce(course_rows, 0) AS course_rows,
    coalesce(quarantined_rows, 0) AS quarantined_rows
FROM (SELECT faculty, max(run_id) AS latest_run_id FROM loads GROUP BY faculty)
LEFT JOIN published USING (faculty)
