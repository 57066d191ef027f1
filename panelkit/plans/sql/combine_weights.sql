WITH cur AS (SELECT lsoa_code AS k, lsoa_code AS cur_code, survey_area_code, country_name FROM areas),
old AS (SELECT old_lsoa_code AS k, min(lsoa_code) AS cur_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
          arg_min(country_name, lsoa_code) AS country_name
        FROM areas WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas)
        GROUP BY old_lsoa_code),
lk AS (SELECT * FROM cur UNION ALL SELECT * FROM old),
pop AS (SELECT survey_area_code, CAST(sum(households_current) AS BIGINT) AS population FROM areas GROUP BY 1),
hh AS (SELECT h.*, lk.cur_code, lk.survey_area_code, lk.country_name FROM households h JOIN lk ON h.lsoa_code = lk.k),
r AS (SELECT * FROM hh WHERE previous_design_weight IS NOT NULL),
s AS (SELECT survey_area_code, cohort, count(*) AS n, avg(previous_design_weight) AS m,
        stddev_samp(previous_design_weight) AS sd FROM r GROUP BY 1, 2),
e AS (SELECT *, CASE WHEN n < 2 OR m = 0 THEN 0.0 ELSE n / (1 + (sd / m) ^ 2) END AS n_eff FROM s),
j AS (SELECT r.household_id, r.survey_area_code, r.cohort, r.previous_design_weight AS w, e.n_eff,
        sum(e.n_eff) OVER (PARTITION BY r.survey_area_code) AS tot
      FROM r JOIN e USING (survey_area_code, cohort))
SELECT household_id, survey_area_code, cohort, n_eff, CASE WHEN tot <> 0 THEN w * n_eff / tot END AS combined_weight
FROM j
