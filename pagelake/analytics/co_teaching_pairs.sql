-- What co_teaching_pairs returns, stated plainly for DuckDB. The tests compare the two.
WITH courses AS (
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
counted AS (
    SELECT *, count(*) OVER (PARTITION BY professor) AS total FROM teaching
)
SELECT
    a.professor AS professor_a,
    b.professor AS professor_b,
    count(*) AS shared_courses,
    a.total AS courses_a,
    b.total AS courses_b
FROM counted a JOIN counted b ON a.course_url = b.course_url AND a.professor < b.professor
GROUP BY ALL
