WITH f AS (SELECT source_file, count(*) AS row_count FROM visits GROUP BY source_file),
d AS (SELECT *, try_strptime(regexp_replace(regexp_extract(regexp_extract(source_file, '[^/]*$'),
                 '^.*_(\d{4}-?\d{2}-?\d{2})', 1), '-', '', 'g'), '%Y%m%d') AS file_date FROM f)
SELECT source_file, file_date, 'survey_responses' AS dataset_name, row_count FROM d
WHERE file_date BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2021-12-31'
