WITH r AS (SELECT DISTINCT * EXCLUDE (source_file) FROM swab_results),
o AS (SELECT *, first_value(ct_ms2) OVER w AS f_ms2, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY swab_sample_barcode, result, pcr_datetime, lab_id, void_reason, received_datetime
                   ORDER BY ct_ms2 NULLS LAST, ct_orf1ab NULLS LAST, ct_n_gene NULLS LAST, ct_s_gene NULLS LAST))
SELECT swab_sample_barcode, result, pcr_datetime, ct_orf1ab, ct_n_gene, ct_s_gene, ct_ms2, received_datetime
FROM o WHERE rn = 1 OR NOT (ct_ms2 IS NOT NULL AND f_ms2 IS NOT NULL AND abs(ct_ms2 - f_ms2) <= 0.25)
