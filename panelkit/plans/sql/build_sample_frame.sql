WITH s AS (
  SELECT household_id, 'previous' AS sample_type, lsoa_code, cohort, tranche_eligible, sample_batch, sample_date,
    previous_design_weight FROM households
  UNION ALL
  SELECT household_id, 'new', lsoa_code, cohort, tranche_eligible,
    (SELECT coalesce(max(sample_batch), 0) + 1 FROM households), sample_date, NULL FROM new_sample)
SELECT s.household_id, s.sample_type, coalesce(c.lsoa_code, o.lsoa_code, s.lsoa_code) AS lsoa_code,
  coalesce(c.survey_area_code, o.survey_area_code) AS survey_area_code,
  coalesce(c.country_name, o.country_name) AS country_name, s.cohort, s.tranche_eligible, s.sample_batch, s.sample_date,
  s.previous_design_weight
FROM s LEFT JOIN areas c ON c.lsoa_code = s.lsoa_code
LEFT JOIN (SELECT old_lsoa_code, min(lsoa_code) AS lsoa_code, arg_min(survey_area_code, lsoa_code) AS survey_area_code,
             arg_min(country_name, lsoa_code) AS country_name FROM areas GROUP BY 1) o ON o.old_lsoa_code = s.lsoa_code
