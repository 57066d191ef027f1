WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits WHERE visit_status = 'Completed')
SELECT visit_id, participant_id, strftime(visit_datetime, '%Y-%m-%d') AS visit_date,
  CAST(CASE work_status WHEN 'Employed' THEN 1 WHEN 'Self-employed' THEN 2
       WHEN 'Furloughed (temporarily not working)' THEN 3
       WHEN 'Not working (unemployed, retired, long-term sick etc.)' THEN 4 WHEN 'Retired' THEN 5
       WHEN 'Student' THEN 6 WHEN 'Child under 5' THEN 7 END AS INTEGER) AS work_status_code,
  CAST(CASE think_had_covid WHEN 'Yes' THEN 1 WHEN 'No' THEN 2 END AS INTEGER) AS think_had_covid_code
FROM v
