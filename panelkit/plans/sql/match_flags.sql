SELECT n.household_id, n.lsoa_code, n.cohort, n.tranche_eligible,
  CASE WHEN n.lsoa_code = h.lsoa_code THEN 1 END AS matched_lsoa_code,
  CASE WHEN n.cohort = h.cohort THEN 1 END AS matched_cohort,
  CASE WHEN n.tranche_eligible = h.tranche_eligible THEN 1 END AS matched_tranche_eligible
FROM new_sample n LEFT JOIN households h USING (household_id)
