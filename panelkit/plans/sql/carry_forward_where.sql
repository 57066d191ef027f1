WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits WHERE visit_datetime IS NOT NULL),
f AS (SELECT *, questionnaire_version >= 2 AND work_status IS NULL AS skipped,
  last_value(work_main_job_title IGNORE NULLS) OVER w AS a, last_value(work_main_job_role IGNORE NULLS) OVER w AS b,
  last_value(work_sector IGNORE NULLS) OVER w AS c, last_value(work_direct_contact IGNORE NULLS) OVER w AS d
  FROM v WINDOW w AS (PARTITION BY participant_id ORDER BY visit_datetime, visit_id ROWS UNBOUNDED PRECEDING))
SELECT visit_id, participant_id, CASE WHEN skipped THEN a ELSE work_main_job_title END AS work_main_job_title,
  CASE WHEN skipped THEN b ELSE work_main_job_role END AS work_main_job_role,
  CASE WHEN skipped THEN c ELSE work_sector END AS work_sector,
  CASE WHEN skipped THEN d ELSE work_direct_contact END AS work_direct_contact
FROM f
