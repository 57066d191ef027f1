WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
r AS (SELECT DISTINCT * EXCLUDE (source_file) FROM swab_results),
l AS (SELECT v.visit_id, coalesce(upper(trim(v.swab_sample_barcode)), upper(trim(r.swab_sample_barcode))) AS bc,
        v.swab_taken_datetime AS taken, r.received_datetime AS recv,
        coalesce(v.survey_completed_datetime, v.window_end, v.visit_datetime) AS ref,
        v.visit_id IS NOT NULL AS vs, r.lab_id IS NOT NULL AS ls
      FROM v FULL OUTER JOIN r ON upper(trim(v.swab_sample_barcode)) = upper(trim(r.swab_sample_barcode)))
SELECT visit_id, bc AS swab_sample_barcode, recv AS received_datetime,
  CASE WHEN vs AND ls THEN CASE WHEN recv <= taken + INTERVAL 21 DAY THEN 'matched' ELSE 'matched_void' END
       WHEN ls THEN CASE WHEN recv < TIMESTAMP '2023-04-30' - INTERVAL 21 DAY THEN 'lab_orphan' ELSE 'lab_pending' END
       ELSE CASE WHEN TIMESTAMP '2023-04-30' >= ref + INTERVAL 7 DAY THEN 'survey_orphan' ELSE 'survey_pending' END
  END AS match_type
FROM l
