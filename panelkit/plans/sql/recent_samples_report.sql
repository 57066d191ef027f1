WITH f AS (SELECT max(try_strptime(regexp_replace(regexp_extract(regexp_extract(source_file, '[^/]*$'),
                   '^.*_(\d{4}-?\d{2}-?\d{2})', 1), '-', '', 'g'), '%Y%m%d')) AS latest FROM visits),
v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits)
SELECT 'swab' AS sample_type, visit_id, swab_sample_barcode AS barcode, survey_completed_datetime
FROM v, f WHERE swab_sample_barcode IS NOT NULL AND survey_completed_datetime > latest - INTERVAL 7 DAY
UNION ALL
SELECT 'blood', visit_id, blood_sample_barcode, survey_completed_datetime
FROM v, f WHERE blood_sample_barcode IS NOT NULL AND survey_completed_datetime > latest - INTERVAL 7 DAY
