SELECT DISTINCT upper(trim(blood_sample_barcode)) AS blood_sample_barcode, blood_sample_type, plate_barcode, well_id,
  upper(trim(detection)) AS detection, CASE WHEN assay_value >= 0 THEN assay_value END AS assay_value,
  received_datetime, arrayed_datetime, source_file,
  try_strptime(regexp_replace(regexp_extract(regexp_extract(source_file, '[^/]*$'),
                 '^.*_(\d{4}-?\d{2}-?\d{2})', 1), '-', '', 'g'), '%Y%m%d') AS file_date
FROM blood_results
