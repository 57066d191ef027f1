WITH a AS (SELECT participant_id, CAST(date_of_birth AS DATE) AS dob FROM participants),
b AS (SELECT participant_id, CASE WHEN dob <= DATE '2022-01-01' THEN CAST(2022 - year(dob)
        - CASE WHEN 1 < month(dob) OR (1 = month(dob) AND 1 < day(dob)) THEN 1 ELSE 0 END AS INTEGER) END AS age FROM a)
SELECT participant_id, age,
  CASE WHEN age >= 70 THEN '70+' WHEN age >= 50 THEN '50-69' WHEN age >= 20 THEN '20-49' WHEN age >= 12 THEN '12-19'
       WHEN age >= 2 THEN '2-11' END AS age_band
FROM b
