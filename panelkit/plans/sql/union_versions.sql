SELECT * REPLACE (
  CASE WHEN questionnaire_version <= 2 THEN NULL ELSE window_id END AS window_id,
  CASE WHEN questionnaire_version <= 2 THEN NULL ELSE window_start END AS window_start,
  CASE WHEN questionnaire_version <= 2 THEN NULL ELSE window_end END AS window_end,
  CASE WHEN questionnaire_version <= 2 THEN NULL ELSE form_start_datetime END AS form_start_datetime,
  CASE WHEN questionnaire_version <= 2 THEN NULL ELSE survey_completed_datetime END AS survey_completed_datetime,
  CASE WHEN questionnaire_version <= 2 THEN NULL ELSE survey_flushed END AS survey_flushed,
  CASE WHEN questionnaire_version <= 2 THEN NULL ELSE swab_barcode_correct END AS swab_barcode_correct,
  CASE WHEN questionnaire_version <= 2 THEN NULL ELSE swab_barcode_entered END AS swab_barcode_entered,
  CASE WHEN questionnaire_version <= 3 THEN NULL ELSE symptoms_selected END AS symptoms_selected)
FROM visits
