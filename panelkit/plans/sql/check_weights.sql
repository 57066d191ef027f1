WITH cur AS (SELECT lsoa_code AS k, lsoa_code AS cur_code, survey_area_code, country_name FROM areas),
old AS (SELECT old_lsoa_code AS k, min(lsoa_code) AS cur_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
          arg_min(country_name, lsoa_code) AS country_name
        FROM areas WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas)
        GROUP BY old_lsoa_code),
lk AS (SELECT * FROM cur UNION ALL SELECT * FROM old),
pop AS (SELECT survey_area_code, CAST(sum(households_current) AS BIGINT) AS population FROM areas GROUP BY 1),
hh AS (SELECT h.*, lk.cur_code, lk.survey_area_code, lk.country_name FROM households h JOIN lk ON h.lsoa_code = lk.k)
SELECT survey_area_code, CAST(coalesce(sum(previous_design_weight), 0) AS DOUBLE) AS weight_sum,
  any_value(pop.population) AS population,
  round(coalesce(sum(previous_design_weight), 0)) = any_value(pop.population) AS sum_ok,
  count(*) FILTER (WHERE previous_design_weight < 0) AS n_negative,
  count(*) FILTER (WHERE previous_design_weight IS NULL) AS n_null,
  round(coalesce(sum(previous_design_weight), 0)) = any_value(pop.population)
    AND count(*) FILTER (WHERE previous_design_weight < 0) = 0
    AND count(*) FILTER (WHERE previous_design_weight IS NULL) = 0 AS passed
FROM hh LEFT JOIN pop USING (survey_area_code) GROUP BY survey_area_code
