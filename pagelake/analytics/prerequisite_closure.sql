-- What prerequisite_closure returns, stated plainly for DuckDB. The tests compare the two.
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
paths (course_url, prerequisite_url, distance) USING KEY (course_url, prerequisite_url) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT paths.course_url, edges.prerequisite_url, paths.distance + 1
    FROM paths
    JOIN edges ON edges.course_url = paths.prerequisite_url
    ANTI JOIN recurring.paths known
        ON known.course_url = paths.course_url AND known.prerequisite_url = edges.prerequisite_url
)
SELECT * FROM paths
