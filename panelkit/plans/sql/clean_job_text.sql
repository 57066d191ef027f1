WITH r AS (SELECT work_main_job_title AS raw_text FROM visits UNION SELECT work_main_job_role FROM visits),
c AS (SELECT raw_text,
        trim(regexp_replace(
          regexp_replace(replace(upper(raw_text), '-', ' '), '[^\p{L}\p{Nd}\s\x{00A0}\x{2007}\x{202F}&]', '', 'g'),
          '[\s\x{00A0}\x{2007}\x{202F}]+', ' ', 'g')) AS t
      FROM r WHERE raw_text IS NOT NULL)
SELECT raw_text, CASE WHEN t = '' OR t IN ('NOT APPLICABLE', 'N A', 'NA', 'NONE') THEN NULL ELSE t END AS clean_text
FROM c
