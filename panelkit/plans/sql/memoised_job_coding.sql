WITH v AS (SELECT upper(trim(regexp_replace(work_main_job_title, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS job_title,
             upper(trim(regexp_replace(work_main_job_role, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS job_role FROM visits),
k AS (SELECT DISTINCT upper(trim(regexp_replace(job_title, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS t,
        upper(trim(regexp_replace(job_role, '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g'))) AS r FROM job_codes)
SELECT job_title, job_role, count(*) AS n_visits FROM v
WHERE job_title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.t IS NOT DISTINCT FROM v.job_title AND k.r IS NOT DISTINCT FROM v.job_role)
GROUP BY job_title, job_role
