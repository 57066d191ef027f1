SELECT DISTINCT v.visit_id, s.received_datetime,
  date_diff('microsecond', v.swab_taken_datetime, s.received_datetime) / 3600000000.0 AS hours_to_receipt,
  CASE WHEN date_diff('microsecond', v.swab_taken_datetime, s.received_datetime) NOT BETWEEN 0 AND 504 * 3600000000 THEN 1 END
    AS outside_bounds
FROM visits v JOIN swab_results s ON upper(trim(v.swab_sample_barcode)) = upper(trim(s.swab_sample_barcode))
