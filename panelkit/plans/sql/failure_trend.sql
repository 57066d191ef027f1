WITH a AS (SELECT DISTINCT * FROM visits),
p AS (SELECT * FROM a WHERE try_strptime(regexp_replace(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^.*_(\d{4}-?\d{2}-?\d{2})', 1), '-', '', 'g'), '%Y%m%d') < TIMESTAMP '2022-01-01'),
da AS (SELECT window_id FROM a WHERE window_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT visit_id) > 1),
dp AS (SELECT window_id FROM p WHERE window_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT visit_id) > 1),
na AS (SELECT unnest(list_filter([
    CASE WHEN r.visit_id IS NULL THEN 'visit_id missing' END,
    CASE WHEN r.participant_id IS NULL THEN 'participant_id missing' END,
    CASE WHEN d.window_id IS NOT NULL THEN 'duplicate window_id' END,
    CASE WHEN r.visit_datetime IS NULL THEN 'visit_datetime missing' END,
    CASE WHEN NOT regexp_full_match(r.swab_sample_barcode, 'SW[B-E][0-9]{8}') THEN 'swab barcode format' END,
    CASE WHEN r.questionnaire_version NOT BETWEEN 0 AND 4 THEN 'version out of range' END,
    CASE WHEN r.member_age_1 > 120 OR r.member_age_2 > 120 OR r.member_age_3 > 120 OR r.member_age_4 > 120
         THEN 'member age over 120' END,
    CASE WHEN r.survey_completed_datetime < r.form_start_datetime THEN 'completed before start' END],
    lambda x: x IS NOT NULL)) AS rule FROM a r LEFT JOIN da d ON r.window_id = d.window_id),
np AS (SELECT unnest(list_filter([
    CASE WHEN r.visit_id IS NULL THEN 'visit_id missing' END,
    CASE WHEN r.participant_id IS NULL THEN 'participant_id missing' END,
    CASE WHEN d.window_id IS NOT NULL THEN 'duplicate window_id' END,
    CASE WHEN r.visit_datetime IS NULL THEN 'visit_datetime missing' END,
    CASE WHEN NOT regexp_full_match(r.swab_sample_barcode, 'SW[B-E][0-9]{8}') THEN 'swab barcode format' END,
    CASE WHEN r.questionnaire_version NOT BETWEEN 0 AND 4 THEN 'version out of range' END,
    CASE WHEN r.member_age_1 > 120 OR r.member_age_2 > 120 OR r.member_age_3 > 120 OR r.member_age_4 > 120
         THEN 'member age over 120' END,
    CASE WHEN r.survey_completed_datetime < r.form_start_datetime THEN 'completed before start' END],
    lambda x: x IS NOT NULL)) AS rule FROM p r LEFT JOIN dp d ON r.window_id = d.window_id),
ca AS (SELECT rule, count(*) AS n FROM na GROUP BY 1),
cp AS (SELECT rule, count(*) AS n FROM np GROUP BY 1)
SELECT coalesce(ca.rule, cp.rule) AS rule, coalesce(ca.n, 0) AS failures_now, coalesce(cp.n, 0) AS failures_previous,
  CAST(CASE coalesce(ca.rule, cp.rule) WHEN 'duplicate window_id' THEN 1 WHEN 'participant_id missing' THEN 2
       ELSE 9999 END AS INTEGER) AS priority
FROM ca FULL OUTER JOIN cp ON ca.rule = cp.rule
