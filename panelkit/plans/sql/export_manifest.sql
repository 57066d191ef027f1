WITH once AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM visits
), cells AS (
  SELECT questionnaire_version AS v, visit_datetime,
         list_transform([visit_id, participant_id::VARCHAR, strftime(visit_datetime, '%Y-%m-%d'), work_status, work_main_job_title, window_id],
           lambda x: coalesce(CASE WHEN x = '' OR regexp_matches(x, '[|"\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE x END, '')) AS c
  FROM once
), records AS (
  SELECT 'v' || v AS folder, coalesce('responses_' || strftime(visit_datetime, '%Y%m'), 'responses_undated') || '.txt' AS file_name,
         'visit_id|participant_id|visit_date|work_status|description_of_main_job_in_own_words' || CASE WHEN v >= 3 THEN '|window_id' ELSE '' END AS header,
         array_to_string(CASE WHEN v >= 3 THEN c ELSE c[:5] END, '|') AS record, v
  FROM cells
), files AS (
  SELECT folder, file_name, header, min(v) AS v, header || chr(10) || string_agg(record, chr(10) ORDER BY record) || chr(10) AS content
  FROM records GROUP BY folder, file_name, header
)
SELECT folder, file_name, strlen(content) AS size_bytes, md5(content) AS md5, header, v >= 3 AS header_ok,
       ['description_of_main_job_in_own_words'] AS long_names
FROM files
