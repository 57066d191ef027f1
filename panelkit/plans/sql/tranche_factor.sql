WITH cur AS (SELECT lsoa_code AS k, lsoa_code AS cur_code, survey_area_code, country_name FROM areas),
old AS (SELECT old_lsoa_code AS k, min(lsoa_code) AS cur_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
          arg_min(country_name, lsoa_code) AS country_name
        FROM areas WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas)
        GROUP BY old_lsoa_code),
lk AS (SELECT * FROM cur UNION ALL SELECT * FROM old),
pop AS (SELECT survey_area_code, CAST(sum(households_current) AS BIGINT) AS population FROM areas GROUP BY 1),
hh AS (SELECT h.*, lk.cur_code, lk.survey_area_code, lk.country_name FROM households h JOIN lk ON h.lsoa_code = lk.k),
t AS (SELECT hh.*, coalesce(tranche_eligible = 'Yes', FALSE) AS el,
        coalesce(tranche_number = (SELECT max(tranche_number) FROM hh), FALSE) AS lt FROM hh),
c AS (SELECT survey_area_code, count(*) FILTER (WHERE el) AS e, count(*) FILTER (WHERE el AND lt) AS s FROM t GROUP BY 1)
SELECT household_id,
  CASE WHEN el AND lt THEN CAST(e AS DOUBLE) / s END AS tranche_factor,
  CASE WHEN el AND lt THEN 100.0 * (e - s) / s END AS excess_pct
FROM t JOIN c USING (survey_area_code)
