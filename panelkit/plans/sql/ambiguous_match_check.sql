WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
r AS (SELECT DISTINCT * EXCLUDE (source_file) FROM swab_results),
p AS (SELECT upper(trim(v.swab_sample_barcode)) AS bc, v.visit_id, r
      FROM v JOIN r ON upper(trim(v.swab_sample_barcode)) = upper(trim(r.swab_sample_barcode)))
SELECT bc AS swab_sample_barcode, count(DISTINCT visit_id) AS n_visits, count(DISTINCT r) AS n_results
FROM p GROUP BY bc HAVING count(DISTINCT visit_id) > 1 OR count(DISTINCT r) > 1
