WITH cur AS (SELECT lsoa_code AS k, lsoa_code AS cur_code, survey_area_code, country_name FROM areas),
old AS (SELECT old_lsoa_code AS k, min(lsoa_code) AS cur_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
          arg_min(country_name, lsoa_code) AS country_name
        FROM areas WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas)
        GROUP BY old_lsoa_code),
lk AS (SELECT * FROM cur UNION ALL SELECT * FROM old),
pop AS (SELECT survey_area_code, CAST(sum(households_current) AS BIGINT) AS population FROM areas GROUP BY 1),
hh AS (SELECT h.*, lk.cur_code, lk.survey_area_code, lk.country_name FROM households h JOIN lk ON h.lsoa_code = lk.k),
t AS (SELECT hh.*, CASE WHEN sample_date = (SELECT max(sample_date) FROM households)
        AND sample_batch = (SELECT max(sample_batch) FROM households) THEN 'new' ELSE 'previous' END AS sample_type
      FROM hh),
c AS (SELECT survey_area_code, count(DISTINCT household_id) AS n FROM t WHERE sample_type = 'new' GROUP BY 1)
SELECT t.household_id, t.survey_area_code, t.cohort, t.sample_type,
  CASE WHEN t.sample_type = 'new' THEN CAST(pop.population AS DOUBLE) / c.n ELSE t.previous_design_weight END
    AS design_weight
FROM t LEFT JOIN c USING (survey_area_code) LEFT JOIN pop USING (survey_area_code)
