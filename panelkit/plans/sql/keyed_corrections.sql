SELECT p.participant_id, p.household_id,
  coalesce((SELECT max(new_value) FROM value_corrections c WHERE c.target_column_name = 'cohort'
            AND c.participant_id = p.participant_id AND c.old_value = p.cohort), p.cohort) AS cohort,
  CASE WHEN p.ethnicity IN (SELECT old_value FROM value_corrections WHERE target_column_name = 'ethnicity' AND participant_id IS NULL)
       THEN (SELECT max(new_value) FROM value_corrections c WHERE c.target_column_name = 'ethnicity'
             AND c.participant_id IS NULL AND c.old_value = p.ethnicity)
       ELSE p.ethnicity END AS ethnicity, h.lsoa_code
FROM participants p LEFT JOIN households h USING (household_id)
