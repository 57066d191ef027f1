WITH cur AS (SELECT lsoa_code AS k, lsoa_code AS cur_code, survey_area_code, country_name FROM areas),
old AS (SELECT old_lsoa_code AS k, min(lsoa_code) AS cur_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
          arg_min(country_name, lsoa_code) AS country_name
        FROM areas WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas)
        GROUP BY old_lsoa_code),
lk AS (SELECT * FROM cur UNION ALL SELECT * FROM old),
pop AS (SELECT survey_area_code, CAST(sum(households_current) AS BIGINT) AS population FROM areas GROUP BY 1),
hh AS (SELECT h.*, lk.cur_code, lk.survey_area_code, lk.country_name FROM households h JOIN lk ON h.lsoa_code = lk.k),
v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits WHERE visit_datetime IS NOT NULL),
x AS (SELECT v.visit_id, v.participant_id, CAST(v.visit_datetime AS DATE) AS vd, CAST(p.date_of_birth AS DATE) AS dob,
        hh.country_name
      FROM v LEFT JOIN participants p ON p.participant_id = v.participant_id
        LEFT JOIN hh ON hh.household_id = v.household_id),
y AS (SELECT *,
  CASE WHEN dob <= vd THEN CAST(year(vd) - year(dob) - CASE WHEN month(vd) < month(dob)
       OR (month(vd) = month(dob) AND day(vd) < day(dob)) THEN 1 ELSE 0 END AS INTEGER) END AS age_exact,
  CASE country_name WHEN 'Scotland' THEN make_date(year(dob), 3, 1) WHEN 'Northern Ireland' THEN make_date(year(dob), 7, 2)
       WHEN 'England' THEN make_date(year(dob), 9, 1) WHEN 'Wales' THEN make_date(year(dob), 9, 1) END AS cutoff
  FROM x),
z AS (SELECT *, CASE country_name WHEN 'Scotland' THEN make_date(year(dob) + CASE WHEN dob >= cutoff THEN 5 ELSE 4 END, 8, 15)
        ELSE make_date(year(dob) + CASE WHEN dob >= cutoff THEN 5 ELSE 4 END, 9, 1) END AS term FROM y),
s AS (SELECT *, year(vd) - year(term) - CASE WHEN month(vd) < month(term)
        OR (month(vd) = month(term) AND day(vd) < day(term)) THEN 1 ELSE 0 END AS yrs FROM z),
sy AS (SELECT *, CAST(CASE WHEN cutoff IS NOT NULL AND yrs BETWEEN 0 AND 13 THEN yrs END AS INTEGER) AS school_year FROM s)
SELECT visit_id,
  CASE WHEN age_exact >= 70 THEN '70+' WHEN age_exact >= 50 THEN '50-69' WHEN age_exact >= 35 THEN '35-49'
       WHEN age_exact >= 25 THEN '25-34'
       WHEN age_exact BETWEEN 2 AND 12 AND (school_year IS NULL OR school_year <= 6) THEN '2-11'
       WHEN school_year BETWEEN 7 AND 11 OR (age_exact BETWEEN 12 AND
            CASE WHEN country_name IN ('Scotland', 'Northern Ireland') THEN 14 ELSE 15 END
            AND (school_year IS NULL OR school_year <= 6)) THEN '12-16'
       WHEN age_exact BETWEEN CASE WHEN country_name IN ('Scotland', 'Northern Ireland') THEN 15 ELSE 16 END AND 24
            AND (school_year IS NULL OR school_year >= 12) THEN '17-24' END AS age_school_band
FROM sy
