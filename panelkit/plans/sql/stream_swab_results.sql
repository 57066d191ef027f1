SELECT upper(trim(swab_sample_barcode)) AS swab_sample_barcode, result, pcr_datetime, lab_id, ct_orf1ab, ct_n_gene,
  ct_s_gene, ct_ms2, void_reason, received_datetime, min(source_file) AS source_file, count(*) AS copies
FROM swab_results GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
