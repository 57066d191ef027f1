WITH r AS (SELECT DISTINCT * FROM visits),
d AS (SELECT window_id FROM r WHERE window_id IS NOT NULL GROUP BY window_id HAVING count(DISTINCT visit_id) > 1),
t AS (SELECT r.visit_id, r.source_file, list_filter([
    CASE WHEN r.visit_id IS NULL THEN 'visit_id missing' END,
    CASE WHEN r.participant_id IS NULL THEN 'participant_id missing' END,
    CASE WHEN d.window_id IS NOT NULL THEN 'duplicate window_id' END,
    CASE WHEN r.visit_datetime IS NULL THEN 'visit_datetime missing' END,
    CASE WHEN NOT regexp_full_match(r.swab_sample_barcode, 'SW[B-E][0-9]{8}') THEN 'swab barcode format' END,
    CASE WHEN r.questionnaire_version NOT BETWEEN 0 AND 4 THEN 'version out of range' END,
    CASE WHEN r.member_age_1 > 120 OR r.member_age_2 > 120 OR r.member_age_3 > 120 OR r.member_age_4 > 120
         THEN 'member age over 120' END,
    CASE WHEN r.survey_completed_datetime < r.form_start_datetime THEN 'completed before start' END],
    lambda x: x IS NOT NULL) AS errors
  FROM r LEFT JOIN d ON r.window_id = d.window_id)
SELECT visit_id, source_file, errors,
  NOT (list_contains(errors, 'visit_id missing') OR list_contains(errors, 'participant_id missing')
       OR list_contains(errors, 'duplicate window_id')) AS valid
FROM t
