-- What course_search_index returns, stated plainly for DuckDB. The tests compare the two.
WITH courses AS (
    SELECT * FROM stored_courses
    QUALIFY row_number() OVER (PARTITION BY course_url ORDER BY run_id DESC, row_id DESC) = 1
),
fields AS (
    SELECT
        course_url,
        unnest([course_name_mk, course_name_en, course_competence, course_content]) AS text
    FROM courses
),
words AS (
    SELECT course_url, unnest(regexp_extract_all(text, '[\pL\pM\p{Nd}]+')) AS word FROM fields
),
postings AS (
    SELECT lower(word) AS term, course_url, count(*) AS occurrences FROM words GROUP BY ALL
)
SELECT
    *,
    count(*) OVER (PARTITION BY term) AS term_courses,
    occurrences * ln((SELECT count(*) FROM courses) / term_courses) AS weight
FROM postings
