WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
r AS (SELECT DISTINCT * EXCLUDE (source_file) FROM swab_results)
SELECT v.visit_id, coalesce(upper(trim(v.swab_sample_barcode)), upper(trim(r.swab_sample_barcode)))
    AS swab_sample_barcode,
  v.swab_taken_datetime, r.result, r.pcr_datetime, r.received_datetime,
  v.visit_id IS NOT NULL AS visit_side, r.lab_id IS NOT NULL AS lab_side
FROM v FULL OUTER JOIN r ON upper(trim(v.swab_sample_barcode)) = upper(trim(r.swab_sample_barcode))
