WITH cur AS (SELECT lsoa_code AS k, lsoa_code AS cur_code, survey_area_code, country_name FROM areas),
old AS (SELECT old_lsoa_code AS k, min(lsoa_code) AS cur_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
          arg_min(country_name, lsoa_code) AS country_name
        FROM areas WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas)
        GROUP BY old_lsoa_code),
lk AS (SELECT * FROM cur UNION ALL SELECT * FROM old),
pop AS (SELECT survey_area_code, CAST(sum(households_current) AS BIGINT) AS population FROM areas GROUP BY 1),
hh AS (SELECT h.*, lk.cur_code, lk.survey_area_code, lk.country_name FROM households h JOIN lk ON h.lsoa_code = lk.k),
d AS (SELECT DISTINCT household_id, CAST(visit_datetime AS DATE) AS vd FROM visits WHERE visit_datetime IS NOT NULL),
x AS (SELECT d.household_id, d.vd, p.participant_id, CAST(p.date_of_birth AS DATE) AS dob, hh.country_name
      FROM d JOIN participants p ON p.household_id = d.household_id AND CAST(p.date_of_birth AS DATE) <= d.vd
      LEFT JOIN hh ON hh.household_id = d.household_id),
y AS (SELECT *,
  CAST(year(vd) - year(dob) - CASE WHEN month(vd) < month(dob) OR (month(vd) = month(dob) AND day(vd) < day(dob))
       THEN 1 ELSE 0 END AS INTEGER) AS age_exact,
  CASE country_name WHEN 'Scotland' THEN make_date(year(dob), 3, 1) WHEN 'Northern Ireland' THEN make_date(year(dob), 7, 2)
       WHEN 'England' THEN make_date(year(dob), 9, 1) WHEN 'Wales' THEN make_date(year(dob), 9, 1) END AS cutoff
  FROM x),
z AS (SELECT *, CASE country_name WHEN 'Scotland' THEN make_date(year(dob) + CASE WHEN dob >= cutoff THEN 5 ELSE 4 END, 8, 15)
        ELSE make_date(year(dob) + CASE WHEN dob >= cutoff THEN 5 ELSE 4 END, 9, 1) END AS term FROM y),
s AS (SELECT *, year(vd) - year(term) - CASE WHEN month(vd) < month(term)
        OR (month(vd) = month(term) AND day(vd) < day(term)) THEN 1 ELSE 0 END AS yrs FROM z),
sy AS (SELECT *, CASE WHEN cutoff IS NOT NULL AND yrs BETWEEN 0 AND 13 THEN yrs END AS school_year FROM s),
g AS (SELECT household_id, vd, count(DISTINCT participant_id) AS members,
        coalesce(bool_or(age_exact >= 50) AND bool_or(age_exact BETWEEN 17 AND 49 OR school_year >= 12)
                 AND bool_or(school_year <= 11), FALSE) AS multigen
      FROM sy GROUP BY 1, 2)
SELECT d.household_id, d.vd AS visit_date, coalesce(g.members, 0) AS members, coalesce(g.multigen, FALSE) AS multigen
FROM d LEFT JOIN g USING (household_id, vd)
