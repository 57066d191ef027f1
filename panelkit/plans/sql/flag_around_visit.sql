WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits WHERE visit_datetime IS NOT NULL),
f AS (SELECT visit_id, participant_id, visit_datetime, coalesce(symptom_fever = 'Yes', FALSE) AS fv FROM v)
SELECT visit_id, participant_id,
  CASE WHEN fv OR coalesce(lag(fv) OVER w, FALSE) OR coalesce(lead(fv) OVER w, FALSE) THEN 'Yes' ELSE 'No' END
    AS fever_around
FROM f WINDOW w AS (PARTITION BY participant_id ORDER BY visit_datetime, visit_id)
