WITH d AS (SELECT DISTINCT work_main_job_title, work_main_job_role FROM visits),
t AS (SELECT *, upper(concat_ws(' ', work_main_job_title, work_main_job_role)) AS x FROM d),
h AS (SELECT *,
  list_filter([CASE WHEN regexp_matches(x, 'NURSE|DOCTOR|PARAMEDIC|MIDWIFE|PHARMACIST|DENTIST|PHYSIO') THEN 'health' END,
               CASE WHEN regexp_matches(x, 'CARE') THEN 'care' END], lambda l: l IS NOT NULL) AS t1,
  list_filter([CASE WHEN regexp_matches(x, 'TEACH|LECTUR|NURSERY') THEN 'education' END,
               CASE WHEN regexp_matches(x, 'STUDENT|STUDYING') THEN 'student' END], lambda l: l IS NOT NULL) AS t2
  FROM t)
SELECT work_main_job_title, work_main_job_role,
  CASE WHEN len(t1) > 0 THEN t1 WHEN len(t2) > 0 THEN t2 END AS labels
FROM h
