WITH cur AS (SELECT lsoa_code AS k, lsoa_code AS cur_code, survey_area_code, country_name FROM areas),
old AS (SELECT old_lsoa_code AS k, min(lsoa_code) AS cur_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
          arg_min(country_name, lsoa_code) AS country_name
        FROM areas WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas)
        GROUP BY old_lsoa_code),
lk AS (SELECT * FROM cur UNION ALL SELECT * FROM old),
pop AS (SELECT survey_area_code, CAST(sum(households_current) AS BIGINT) AS population FROM areas GROUP BY 1),
hh AS (SELECT h.*, lk.cur_code, lk.survey_area_code, lk.country_name FROM households h JOIN lk ON h.lsoa_code = lk.k),
f AS (SELECT household_id, survey_area_code, previous_design_weight AS w FROM hh WHERE previous_design_weight > 0),
k AS (SELECT *, -ln((CAST('0x' || substr(md5(concat_ws('|', '42', 'weighted:previous_design_weight',
        CAST(household_id AS VARCHAR))), 1, 8) AS UBIGINT) + 0.5) / 4294967296.0) / w AS key FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY survey_area_code ORDER BY key, household_id) AS rn FROM k)
SELECT survey_area_code, household_id FROM r WHERE rn = 1
