WITH cur AS (SELECT lsoa_code AS k, lsoa_code AS cur_code, survey_area_code, country_name FROM areas),
old AS (SELECT old_lsoa_code AS k, min(lsoa_code) AS cur_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
          arg_min(country_name, lsoa_code) AS country_name
        FROM areas WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas)
        GROUP BY old_lsoa_code),
lk AS (SELECT * FROM cur UNION ALL SELECT * FROM old),
pop AS (SELECT survey_area_code, CAST(sum(households_current) AS BIGINT) AS population FROM areas GROUP BY 1),
hh AS (SELECT h.*, lk.cur_code, lk.survey_area_code, lk.country_name FROM households h JOIN lk ON h.lsoa_code = lk.k),
r AS (SELECT hh.*, sum(previous_design_weight) OVER (PARTITION BY survey_area_code) AS sw
      FROM hh WHERE previous_design_weight IS NOT NULL)
SELECT household_id, survey_area_code,
  CAST(CASE WHEN sw <> 0 THEN previous_design_weight * pop.population / sw END AS DECIMAL(38, 20)) AS scaled_weight
FROM r LEFT JOIN pop USING (survey_area_code)
