WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits WHERE visit_datetime IS NOT NULL)
SELECT visit_id, participant_id,
  coalesce(work_status, last_value(work_status IGNORE NULLS) OVER w) AS work_status,
  coalesce(work_sector, last_value(work_sector IGNORE NULLS) OVER w) AS work_sector,
  coalesce(work_main_job_title, last_value(work_main_job_title IGNORE NULLS) OVER w) AS work_main_job_title
FROM v
WINDOW w AS (PARTITION BY participant_id ORDER BY visit_datetime, visit_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
