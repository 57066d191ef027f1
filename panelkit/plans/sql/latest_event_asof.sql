WITH v AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM visits)),
e AS (SELECT participant_id, contact_known_date AS d, contact_known_type AS t,
        CASE contact_known_type WHEN 'Living in your own home' THEN 2 WHEN 'Outside your home' THEN 1 ELSE 0 END AS r
      FROM v WHERE contact_known_date IS NOT NULL),
j AS (SELECT v.visit_id, v.participant_id, e.d, e.t,
        row_number() OVER (PARTITION BY v.rid ORDER BY e.d DESC NULLS LAST, e.r DESC, e.t NULLS LAST) AS rn
      FROM v LEFT JOIN e ON e.participant_id = v.participant_id AND e.d <= v.visit_datetime
      WHERE v.visit_datetime IS NOT NULL)
SELECT visit_id, participant_id, d AS contact_date_asof, t AS contact_type_asof,
  CASE WHEN d IS NOT NULL THEN 'Yes' ELSE 'No' END AS contact_any
FROM j WHERE rn = 1
