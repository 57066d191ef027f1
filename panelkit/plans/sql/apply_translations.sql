WITH texts AS (
  SELECT DISTINCT visit_id, free_text_comment, work_main_job_title, work_main_job_role FROM visits WHERE response_language = 'Welsh'
), cells AS (
  FROM texts UNPIVOT INCLUDE NULLS (cell FOR target IN (free_text_comment, work_main_job_title, work_main_job_role))
), judged AS (
  SELECT c.visit_id, c.target, any_value(c.cell) AS cell, count(t.old_value) AS n_sent,
         max({'at': coalesce(t.returned_datetime, '0001-01-01'::TIMESTAMP), 'new': t.new_value}) FILTER (t.new_value IS NOT NULL) AS newest
  FROM cells c LEFT JOIN translations t ON t.visit_id = c.visit_id AND t.target_column_name = c.target AND t.old_value = c.cell
  GROUP BY c.visit_id, c.target
)
SELECT visit_id,
       max(coalesce(newest.new, cell)) FILTER (target = 'free_text_comment') AS free_text_comment,
       max(coalesce(newest.new, cell)) FILTER (target = 'work_main_job_title') AS work_main_job_title,
       max(coalesce(newest.new, cell)) FILTER (target = 'work_main_job_role') AS work_main_job_role,
       count(newest) AS n_translated,
       count(*) FILTER (n_sent > 0 AND newest IS NULL) AS n_waiting,
       count(*) FILTER (cell IS NOT NULL AND n_sent = 0) AS n_unsent
FROM judged GROUP BY visit_id
