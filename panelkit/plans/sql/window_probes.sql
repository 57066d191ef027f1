WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits WHERE visit_datetime IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY visit_datetime, visit_id) AS place FROM v)
SELECT participant_id,
  CAST(arg_min(vaccine_doses, (visit_datetime, visit_id)) FILTER (place > 1 AND vaccine_doses IS NOT NULL) AS INTEGER) AS next_doses,
  arg_min(visit_id, (visit_datetime, visit_id)) FILTER (place > 1 AND vaccine_doses IS NOT NULL) AS next_doses_visit_id,
  count(vaccine_doses) = 0 AS doses_all_null,
  count(vaccine_doses) FILTER (place > 1) = 0 AS later_doses_all_null
FROM n GROUP BY participant_id
