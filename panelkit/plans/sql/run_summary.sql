SELECT 'visits' AS table_name, source_file, count(*) AS rows, CAST(NULL AS BIGINT) AS duplicated_ids
FROM visits GROUP BY source_file
UNION ALL SELECT 'visits', NULL, (SELECT count(*) FROM visits),
  (SELECT count(*) FROM (SELECT visit_id FROM visits GROUP BY visit_id HAVING count(*) > 1))
UNION ALL SELECT 'swab_results', source_file, count(*), NULL FROM swab_results GROUP BY source_file
UNION ALL SELECT 'swab_results', NULL, (SELECT count(*) FROM swab_results),
  (SELECT count(*) FROM (SELECT swab_sample_barcode FROM swab_results GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'blood_results', source_file, count(*), NULL FROM blood_results GROUP BY source_file
UNION ALL SELECT 'blood_results', NULL, (SELECT count(*) FROM blood_results),
  (SELECT count(*) FROM (SELECT blood_sample_barcode FROM blood_results GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'submissions', source_file, count(*), NULL FROM submissions GROUP BY source_file
UNION ALL SELECT 'submissions', NULL, (SELECT count(*) FROM submissions),
  (SELECT count(*) FROM (SELECT submission_id FROM submissions GROUP BY 1 HAVING count(*) > 1))
