-- What program_overlap returns, stated plainly for DuckDB. The tests compare the two.
WITH current_rows AS (
    SELECT * FROM stored_curricula
    QUALIFY run_id = max(run_id) OVER (PARTITION BY study_program_url)
),
members AS (
    SELECT study_program_url AS program, course_url, count(*) OVER (PARTITION BY program) AS size
    FROM (SELECT DISTINCT study_program_url, course_url FROM current_rows)
)
SELECT
    a.program AS program_a,
    b.program AS program_b,
    a.size AS courses_a,
    b.size AS courses_b,
    count(*) AS shared_courses,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.course_url = b.course_url AND a.program < b.program
GROUP BY a.program, b.program, a.size, b.size
HAVING 2 * count(*) >= a.size + b.size - count(*)
