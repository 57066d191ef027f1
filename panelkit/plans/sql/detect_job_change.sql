WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits WHERE visit_datetime IS NOT NULL)
SELECT visit_id, participant_id,
  CASE WHEN row_number() OVER w = 1 THEN
         CASE WHEN work_status IS NOT NULL OR work_sector IS NOT NULL OR work_main_job_title IS NOT NULL
                OR work_main_job_role IS NOT NULL THEN 'Yes' ELSE 'No' END
       WHEN work_status IS DISTINCT FROM lag(work_status) OVER w
         OR work_sector IS DISTINCT FROM lag(work_sector) OVER w
         OR work_main_job_title IS DISTINCT FROM lag(work_main_job_title) OVER w
         OR work_main_job_role IS DISTINCT FROM lag(work_main_job_role) OVER w THEN 'Yes'
       ELSE 'No' END AS job_changed
FROM v WINDOW w AS (PARTITION BY participant_id ORDER BY visit_datetime, visit_id)
