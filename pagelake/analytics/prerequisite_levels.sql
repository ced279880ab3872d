-- What prerequisite_levels returns, stated plainly for DuckDB. The tests compare the two.
WITH RECURSIVE courses AS (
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
edges AS (
    SELECT course_url, prerequisite_url FROM citations
    WHERE prerequisite_url IN (SELECT course_url FROM courses)
),
reachable AS (
    SELECT * FROM edges
    UNION
    SELECT reachable.course_url, edges.prerequisite_url
    FROM reachable JOIN edges ON edges.course_url = reachable.prerequisite_url
),
on_cycle AS (
    SELECT course_url FROM reachable WHERE course_url = prerequisite_url
),
blocked AS (
    SELECT course_url FROM reachable WHERE prerequisite_url IN (FROM on_cycle)
),
chains AS (
    SELECT course_url, 0 AS length FROM courses WHERE course_url NOT IN (FROM blocked)
    UNION
    SELECT edges.course_url, length + 1
    FROM chains JOIN edges ON edges.prerequisite_url = chains.course_url
    WHERE edges.course_url NOT IN (FROM blocked)
)
SELECT
    course_url,
    CASE
        WHEN course_url IN (FROM on_cycle) THEN 'on_cycle'
        WHEN course_url IN (FROM blocked) THEN 'blocked'
        ELSE 'ok'
    END AS state,
    max(length) AS chain_length
FROM courses LEFT JOIN chains USING (course_url)
GROUP BY course_url
