-- What conform_scraped_rows returns, stated plainly for DuckDB. The tests compare the two.
WITH items AS (
    SELECT DISTINCT
        item_id, queued_at, study_program_url, is_elective, href,
        regexp_replace(
            COLUMNS('_text$'), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        )
    FROM scraped_rows
),
repaired_items AS (
    SELECT
        *,
        coalesce(regexp_matches(name_text, '^F23L[1-3][SW]\p{Nd}{3}'), false) AS repaired,
        if(repaired, upper(split_part(name_text, ' ', 1)), code_text) AS course_code,
        if(repaired, regexp_replace(name_text, '^[^ ]* ?', ''), name_text) AS course_name_mk,
        'https://uni.example' || href AS course_url
    FROM items
),
checked AS (
    SELECT
        *,
        if(is_elective, 'ELECTIVE', 'MANDATORY') AS course_type,
        coalesce(semester_text, if(is_elective, NULL, heading_text)) AS semester,
        try_cast(regexp_extract(duration_text, '^[+-]?[0-9]+$') AS INT) AS study_program_duration,
        try_cast(regexp_extract(semester, '^[+-]?[0-9]+$') AS INT) AS course_semester,
        CASE
            WHEN code_text || name_text IS NULL THEN 'not_a_course'
            WHEN program_text || duration_text || href || semester IS NULL THEN 'missing_field'
            WHEN study_program_duration IS NULL OR course_semester IS NULL THEN 'bad_integer'
            ELSE 'ok'
        END AS outcome
    FROM repaired_items
)
SELECT
    item.item_id, item.outcome, ok.program_text AS study_program_name, ok.study_program_duration,
    ok.study_program_url, ok.course_code, ok.course_name_mk, ok.course_url, ok.course_semester,
    ok.course_type
FROM checked item LEFT JOIN checked ok ON ok.item_id = item.item_id AND ok.outcome = 'ok'
