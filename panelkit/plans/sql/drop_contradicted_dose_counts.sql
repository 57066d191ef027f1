WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
s AS (SELECT visit_id, participant_id, visit_datetime, vaccine_doses, 1 AS slot, vaccine_type_1 AS vaccine_type,
        vaccine_type_other_1 AS vaccine_type_other, vaccine_date_1 AS vaccine_date FROM v
      UNION ALL SELECT visit_id, participant_id, visit_datetime, vaccine_doses, 2, vaccine_type_2, vaccine_type_other_2,
        vaccine_date_2 FROM v
      UNION ALL SELECT visit_id, participant_id, visit_datetime, vaccine_doses, 3, vaccine_type_3, vaccine_type_other_3,
        vaccine_date_3 FROM v),
k AS (SELECT * FROM s WHERE vaccine_date IS NOT NULL AND visit_datetime IS NOT NULL)
SELECT visit_id, CAST(slot AS INTEGER) AS slot, vaccine_date, vaccine_doses FROM k
WHERE NOT coalesce(vaccine_doses >= 3
  AND EXISTS (SELECT 1 FROM v WHERE v.participant_id = k.participant_id AND v.visit_datetime > k.visit_datetime
              AND v.vaccine_doses < 3)
  AND abs(date_diff('day', CAST(visit_datetime AS DATE), CAST(vaccine_date AS DATE))) > 331, FALSE)
