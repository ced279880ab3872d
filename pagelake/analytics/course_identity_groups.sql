-- What course_identity_groups returns, stated plainly for DuckDB. The tests compare the two.
WITH RECURSIVE labelled AS (
    SELECT DISTINCT
        course_url,
        if(len(split(course_url, '/')) > 4, split(course_url, '/')[4], '') AS faculty,
        unnest([
            'name ' || nullif(course_name_mk, ''),
            if(regexp_matches(course_code, '^F23L[1-3][SW]\p{Nd}{3}'), 'code ' || course_code, NULL)
        ]) AS label
    FROM stored_courses
),
links AS (
    SELECT DISTINCT a.course_url AS url, b.course_url AS other
    FROM labelled a JOIN labelled b USING (faculty, label)
),
connected AS (
    SELECT course_url, course_url AS other FROM stored_courses
    UNION
    SELECT course_url, links.other FROM connected JOIN links ON links.url = connected.other
)
SELECT course_url, min(other) AS group_url, count(*) AS group_size
FROM connected
GROUP BY course_url
