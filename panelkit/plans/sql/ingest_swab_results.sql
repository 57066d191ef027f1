WITH r AS (SELECT *, try_strptime(regexp_replace(regexp_extract(regexp_extract(source_file, '[^/]*$'),
                 '^.*_(\d{4}-?\d{2}-?\d{2})', 1), '-', '', 'g'), '%Y%m%d') AS fd FROM swab_results),
k AS (SELECT *, row_number() OVER (PARTITION BY swab_sample_barcode, result, pcr_datetime, lab_id, ct_orf1ab,
        ct_n_gene, ct_s_gene, ct_ms2, void_reason, received_datetime ORDER BY fd NULLS LAST, source_file) AS rn FROM r)
SELECT upper(trim(swab_sample_barcode)) AS swab_sample_barcode,
  CASE lower(trim(result)) WHEN 'positive' THEN 'Positive' WHEN 'negative' THEN 'Negative' WHEN 'void' THEN 'Void' END
    AS result,
  pcr_datetime, lab_id,
  CASE WHEN ct_orf1ab > 0 THEN ct_orf1ab END AS ct_orf1ab, CASE WHEN ct_n_gene > 0 THEN ct_n_gene END AS ct_n_gene,
  CASE WHEN ct_s_gene > 0 THEN ct_s_gene END AS ct_s_gene, CASE WHEN ct_ms2 > 0 THEN ct_ms2 END AS ct_ms2,
  void_reason, received_datetime, source_file, fd AS file_date
FROM k WHERE rn = 1
