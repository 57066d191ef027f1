WITH cur AS (SELECT lsoa_code AS k, lsoa_code AS cur_code, survey_area_code, country_name FROM areas),
old AS (SELECT old_lsoa_code AS k, min(lsoa_code) AS cur_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
          arg_min(country_name, lsoa_code) AS country_name
        FROM areas WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas)
        GROUP BY old_lsoa_code),
lk AS (SELECT * FROM cur UNION ALL SELECT * FROM old),
pop AS (SELECT survey_area_code, CAST(sum(households_current) AS BIGINT) AS population FROM areas GROUP BY 1),
hh AS (SELECT h.*, lk.cur_code, lk.survey_area_code, lk.country_name FROM households h JOIN lk ON h.lsoa_code = lk.k),
p AS (SELECT participant_id, household_id,
        CASE lower(trim(sex)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'f' THEN 'Female' END AS s
      FROM participants),
a AS (SELECT p.*, hh.survey_area_code FROM p LEFT JOIN hh ON hh.household_id = p.household_id),
sh AS (SELECT survey_area_code, count(*) FILTER (WHERE s = 'Female') / count(*) AS pf FROM a
       WHERE s IS NOT NULL GROUP BY 1),
u AS (SELECT a.*, sh.pf,
        (CAST('0x' || substr(md5(concat_ws('|', '42', 'share:sex', CAST(participant_id AS VARCHAR))), 1, 8) AS UBIGINT)
         + 0.5) / 4294967296.0 AS u
      FROM a LEFT JOIN sh ON sh.survey_area_code = a.survey_area_code)
SELECT participant_id,
  CASE WHEN s IS NULL AND pf IS NOT NULL AND survey_area_code IS NOT NULL
       THEN CASE WHEN u < pf THEN 'Female' ELSE 'Male' END ELSE s END AS sex,
  CASE WHEN s IS NULL AND pf IS NOT NULL AND survey_area_code IS NOT NULL THEN 1 ELSE 0 END AS is_imputed
FROM u
