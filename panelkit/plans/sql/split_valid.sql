WITH judged AS (
  SELECT DISTINCT *, lower(trim(result)) AS r,
         coalesce(ct_orf1ab > 0, false) OR coalesce(ct_n_gene > 0, false) OR coalesce(ct_s_gene > 0, false) AS target
  FROM swab_results
), listed AS (
  SELECT *, list_filter([
    CASE WHEN r IS NULL OR r NOT IN ('negative', 'positive', 'void') THEN 'result missing' END,
    CASE WHEN pcr_datetime IS NULL THEN 'test date missing' END,
    CASE WHEN r = 'positive' AND NOT target THEN 'positive without target' END,
    CASE WHEN r = 'void' AND void_reason IS NULL THEN 'void without reason' END], lambda x: x IS NOT NULL) AS errors
  FROM judged
)
SELECT * EXCLUDE (r, target), NOT list_has_any(errors, ['result missing', 'test date missing']) AS valid_any,
       NOT list_has_all(errors, ['result missing', 'test date missing']) AS valid_all
FROM listed
