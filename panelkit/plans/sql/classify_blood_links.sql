WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits WHERE blood_sample_barcode IS NOT NULL),
r AS (SELECT DISTINCT * FROM blood_results),
l AS (SELECT v.visit_id, coalesce(upper(trim(v.blood_sample_barcode)), upper(trim(r.blood_sample_barcode))) AS bc,
        r.plate_barcode, r.well_id, v.blood_taken_datetime AS taken, r.received_datetime AS recv,
        v.visit_datetime, r.assay_value, v.visit_id IS NOT NULL AS vs, r.well_id IS NOT NULL AS ls
      FROM v FULL OUTER JOIN r ON upper(trim(v.blood_sample_barcode)) = upper(trim(r.blood_sample_barcode)))
SELECT visit_id, bc AS blood_sample_barcode, plate_barcode, well_id,
  CASE WHEN vs AND ls THEN CASE WHEN recv <= taken + INTERVAL 28 DAY THEN 'matched' ELSE 'matched_void' END
       WHEN ls THEN CASE WHEN recv < TIMESTAMP '2023-04-30' - INTERVAL 28 DAY THEN 'lab_orphan' ELSE 'lab_pending' END
       ELSE CASE WHEN TIMESTAMP '2023-04-30' >= visit_datetime + INTERVAL 7 DAY THEN 'survey_orphan'
                 ELSE 'survey_pending' END
  END AS match_type,
  CASE WHEN assay_value >= 180 THEN '180+' WHEN assay_value >= 43 THEN '43-179' WHEN assay_value >= 0 THEN '0-42' END
    AS assay_band
FROM l
