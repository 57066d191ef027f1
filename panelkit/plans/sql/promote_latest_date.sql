WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
r AS (SELECT participant_id, contact_known_date AS d FROM v WHERE contact_known_type IS NOT NULL AND contact_known_date IS NOT NULL),
m AS (SELECT v.*, (SELECT max(d) FROM r WHERE r.participant_id = v.participant_id) AS latest,
  (SELECT max(d) FROM r WHERE r.participant_id = v.participant_id AND r.d <= v.visit_datetime) AS passed FROM v),
p AS (SELECT *, contact_known_type IS NOT NULL AND latest IS NOT NULL
        AND (contact_known_date IS NULL OR coalesce(passed > contact_known_date, false)) AS promoted FROM m)
SELECT visit_id, participant_id, CASE WHEN promoted THEN latest ELSE contact_known_date END AS contact_known_date,
  promoted AS date_promoted
FROM p
