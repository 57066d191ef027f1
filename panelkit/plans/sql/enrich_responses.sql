WITH codes AS (
WITH k AS (SELECT DISTINCT upper(trim(regexp_replace(job_title, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS job_title,
             upper(trim(regexp_replace(job_role, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS job_role,
             CASE WHEN regexp_full_match(occupation_code, '[0-9]+') THEN occupation_code ELSE 'uncodeable' END AS code
           FROM job_codes),
n AS (SELECT job_title, job_role, code FROM k WHERE code <> 'uncodeable'),
l AS (SELECT job_title, job_role, max(length(code)) AS ml FROM n GROUP BY ALL),
b AS (SELECT n.job_title, n.job_role, count(*) AS c, min(n.code) AS code FROM n JOIN l
        ON n.job_title IS NOT DISTINCT FROM l.job_title AND n.job_role IS NOT DISTINCT FROM l.job_role
       AND length(n.code) = l.ml GROUP BY ALL),
keys AS (SELECT DISTINCT job_title, job_role FROM k)
SELECT keys.job_title, keys.job_role,
  CASE WHEN keys.job_title IS NULL OR b.c > 1 THEN NULL ELSE coalesce(b.code, 'uncodeable') END AS occupation_code,
  CASE WHEN keys.job_title IS NULL OR b.c > 1 THEN 'rejected' ELSE 'resolved' END AS status,
  CASE WHEN keys.job_title IS NULL THEN 'null_title' WHEN b.c > 1 THEN 'ambiguous' END AS reason
FROM keys LEFT JOIN b ON keys.job_title IS NOT DISTINCT FROM b.job_title AND keys.job_role IS NOT DISTINCT FROM b.job_role),
v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
k AS (SELECT *, upper(trim(regexp_replace(work_main_job_title, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS t,
        upper(trim(regexp_replace(work_main_job_role, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS r FROM v)
SELECT k.visit_id, k.participant_id, p.household_id, p.cohort, h.previous_design_weight AS design_weight,
  CASE WHEN k.work_main_job_title IS NULL AND k.work_main_job_role IS NULL THEN 'uncodeable' ELSE c.occupation_code END AS occupation_code
FROM k LEFT JOIN participants p USING (participant_id) LEFT JOIN households h ON h.household_id = p.household_id
LEFT JOIN codes c ON c.status = 'resolved' AND c.job_title = k.t AND c.job_role IS NOT DISTINCT FROM k.r
