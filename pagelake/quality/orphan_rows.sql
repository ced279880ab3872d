-- What orphan_rows returns, stated plainly for DuckDB. The tests compare the two.
SELECT
    run_id, 'program_without_curriculum' AS problem, study_program_url AS url, count(*) AS row_count
FROM stored_programs ANTI JOIN stored_curricula USING (run_id, study_program_url)
GROUP BY ALL
UNION ALL
SELECT run_id, 'curriculum_without_program', study_program_url, count(*)
FROM stored_curricula ANTI JOIN stored_programs USING (run_id, study_program_url)
GROUP BY ALL
UNION ALL
SELECT run_id, 'course_not_loaded', course_url, count(*)
FROM stored_curricula ANTI JOIN stored_courses USING (run_id, course_url)
GROUP BY ALL
UNION ALL
SELECT run_id, 'course_not_listed', course_url, count(*)
FROM stored_courses ANTI JOIN stored_curricula USING (run_id, course_url)
GROUP BY ALL
