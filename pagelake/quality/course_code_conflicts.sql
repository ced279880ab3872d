-- What course_code_conflicts returns, stated plainly for DuckDB. The tests compare the two.
WITH loaded AS (
    SELECT run_id, course_url, list_sort(list(DISTINCT course_code)) AS course_codes
    FROM stored_courses
    GROUP BY ALL
)
SELECT
    run_id,
    course_url,
    list_sort(list(DISTINCT course_code)) AS listed_codes,
    course_codes,
    count(*) FILTER (course_code NOT IN course_codes) AS unmatched_rows,
    count(DISTINCT study_program_url) FILTER (course_code NOT IN course_codes) AS programs
FROM stored_curricula JOIN loaded USING (run_id, course_url)
GROUP BY run_id, course_url, course_codes
HAVING listed_codes <> course_codes
