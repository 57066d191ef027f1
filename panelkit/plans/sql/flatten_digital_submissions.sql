WITH s AS (SELECT submission_id, source_file, CAST(payload AS JSON) AS j FROM submissions WHERE json_valid(payload)),
f AS (SELECT *, json_extract_string(j, '$.data.answer_codes[*].code') AS codes,
        json_extract(j, '$.data.answers[*].value') AS vals
      FROM s
      WHERE NOT coalesce(TRY_CAST(json_extract_string(j, '$.data.feedback_count') AS INTEGER) > 0, FALSE)
        AND NOT coalesce(TRY_CAST(json_extract_string(j, '$.flushed') AS BOOLEAN), FALSE))
SELECT submission_id, source_file, json_extract_string(j, '$.tx_id') AS tx_id,
  json_extract_string(j, '$.visit_id') AS visit_id,
  try_strptime(json_extract_string(j, '$.submitted_at'), '%Y-%m-%dT%H:%M:%S') AS submitted_at,
  json_extract_string(j, '$.survey_metadata.form_type') AS form_type,
  json_extract_string(j, '$.survey_metadata.language') AS language,
  CASE WHEN list_position(codes, 'think_had_covid') IS NULL THEN NULL
       WHEN json_type(vals[list_position(codes, 'think_had_covid')]) = 'ARRAY' THEN array_to_string(from_json(vals[list_position(codes, 'think_had_covid')], '["VARCHAR"]'), ';')
       ELSE json_extract_string(vals[list_position(codes, 'think_had_covid')], '$') END AS think_had_covid,
  CASE WHEN list_position(codes, 'symptom_fever') IS NULL THEN NULL
       WHEN json_type(vals[list_position(codes, 'symptom_fever')]) = 'ARRAY' THEN array_to_string(from_json(vals[list_position(codes, 'symptom_fever')], '["VARCHAR"]'), ';')
       ELSE json_extract_string(vals[list_position(codes, 'symptom_fever')], '$') END AS symptom_fever,
  CASE WHEN list_position(codes, 'symptom_cough') IS NULL THEN NULL
       WHEN json_type(vals[list_position(codes, 'symptom_cough')]) = 'ARRAY' THEN array_to_string(from_json(vals[list_position(codes, 'symptom_cough')], '["VARCHAR"]'), ';')
       ELSE json_extract_string(vals[list_position(codes, 'symptom_cough')], '$') END AS symptom_cough,
  CASE WHEN list_position(codes, 'work_status') IS NULL THEN NULL
       WHEN json_type(vals[list_position(codes, 'work_status')]) = 'ARRAY' THEN array_to_string(from_json(vals[list_position(codes, 'work_status')], '["VARCHAR"]'), ';')
       ELSE json_extract_string(vals[list_position(codes, 'work_status')], '$') END AS work_status,
  CASE WHEN list_position(codes, 'vaccine_doses') IS NULL THEN NULL
       WHEN json_type(vals[list_position(codes, 'vaccine_doses')]) = 'ARRAY' THEN array_to_string(from_json(vals[list_position(codes, 'vaccine_doses')], '["VARCHAR"]'), ';')
       ELSE json_extract_string(vals[list_position(codes, 'vaccine_doses')], '$') END AS vaccine_doses,
  CASE WHEN list_position(codes, 'work_main_job_title') IS NULL THEN NULL
       WHEN json_type(vals[list_position(codes, 'work_main_job_title')]) = 'ARRAY' THEN array_to_string(from_json(vals[list_position(codes, 'work_main_job_title')], '["VARCHAR"]'), ';')
       ELSE json_extract_string(vals[list_position(codes, 'work_main_job_title')], '$') END AS work_main_job_title,
  CASE WHEN list_position(codes, 'symptoms_selected') IS NULL THEN NULL
       WHEN json_type(vals[list_position(codes, 'symptoms_selected')]) = 'ARRAY' THEN array_to_string(from_json(vals[list_position(codes, 'symptoms_selected')], '["VARCHAR"]'), ';')
       ELSE json_extract_string(vals[list_position(codes, 'symptoms_selected')], '$') END AS symptoms_selected,
  CASE WHEN list_position(codes, 'contact_known_type') IS NULL THEN NULL
       WHEN json_type(vals[list_position(codes, 'contact_known_type')]) = 'ARRAY' THEN array_to_string(from_json(vals[list_position(codes, 'contact_known_type')], '["VARCHAR"]'), ';')
       ELSE json_extract_string(vals[list_position(codes, 'contact_known_type')], '$') END AS contact_known_type
FROM f
