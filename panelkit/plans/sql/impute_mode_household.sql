WITH c AS (SELECT household_id, ethnicity, count(*) AS n FROM participants WHERE ethnicity IS NOT NULL GROUP BY 1, 2),
m AS (SELECT household_id, max(n) AS mx FROM c GROUP BY 1),
u AS (SELECT c.household_id, any_value(c.ethnicity) AS mode FROM c JOIN m ON c.household_id = m.household_id AND c.n = m.mx
      GROUP BY c.household_id HAVING count(*) = 1)
SELECT p.participant_id, p.household_id, coalesce(p.ethnicity, u.mode) AS ethnicity,
  CASE WHEN p.ethnicity IS NULL AND u.mode IS NOT NULL THEN 1 ELSE 0 END AS ethnicity_is_imputed,
  CASE WHEN p.ethnicity IS NULL AND u.mode IS NOT NULL THEN 'household_mode' END AS ethnicity_imputation_method
FROM participants p LEFT JOIN u USING (household_id)
