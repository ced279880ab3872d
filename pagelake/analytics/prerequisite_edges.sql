-- What prerequisite_edges returns, stated plainly for DuckDB. The tests compare the two.
WITH courses AS (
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
)
SELECT
    citations.course_url,
    code AS prerequisite_code,
    prerequisite_url,
    cited.course_url IS NOT NULL AS resolved,
    cited.course_name_mk AS prerequisite_name
FROM citations LEFT JOIN courses cited ON cited.course_url = prerequisite_url
