WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
s AS (SELECT visit_id, participant_id, visit_datetime, vaccine_doses, 1 AS slot, vaccine_type_1 AS vaccine_type,
        vaccine_type_other_1 AS vaccine_type_other, vaccine_date_1 AS vaccine_date FROM v
      UNION ALL SELECT visit_id, participant_id, visit_datetime, vaccine_doses, 2, vaccine_type_2, vaccine_type_other_2,
        vaccine_date_2 FROM v
      UNION ALL SELECT visit_id, participant_id, visit_datetime, vaccine_doses, 3, vaccine_type_3, vaccine_type_other_3,
        vaccine_date_3 FROM v),
d AS (SELECT *, min(CAST(vaccine_date AS DATE)) OVER (PARTITION BY participant_id) AS anchor
      FROM s WHERE vaccine_date IS NOT NULL),
b AS (SELECT *, floor(date_diff('day', anchor, CAST(vaccine_date AS DATE)) / 16) AS bin FROM d),
g AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY participant_id ORDER BY bin) AS INTEGER) AS dose_group FROM b)
SELECT visit_id, CAST(slot AS INTEGER) AS slot, participant_id, vaccine_date, dose_group FROM g
