WITH r AS (SELECT *, try_strptime(regexp_replace(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^.*_(\d{4}-?\d{2}-?\d{2})', 1), '-', '', 'g'), '%Y%m%d') AS fd FROM visits),
o AS (SELECT *, row_number() OVER (PARTITION BY
      visit_id, participant_id, household_id, questionnaire_version, visit_datetime, visit_status,
      window_id, window_start, window_end, form_start_datetime, survey_completed_datetime, survey_flushed,
      swab_sample_barcode, swab_barcode_correct, swab_barcode_entered, blood_sample_barcode, swab_taken_datetime, blood_taken_datetime,
      work_status, work_main_job_title, work_main_job_role, work_sector, work_direct_contact, symptom_fever,
      symptom_cough, symptom_fatigue, symptom_loss_of_taste, symptom_headache, symptoms_selected, think_had_covid,
      think_had_covid_date, contact_known_type, contact_known_date, vaccine_doses, vaccine_type_1, vaccine_type_other_1,
      vaccine_date_1, vaccine_type_2, vaccine_type_other_2, vaccine_date_2, vaccine_type_3, vaccine_type_other_3,
      vaccine_date_3, member_age_1, member_age_2, member_age_3, member_age_4, response_language,
      free_text_comment
      ORDER BY fd NULLS LAST, source_file) AS rn FROM r),
k AS (SELECT * FROM o WHERE rn = 1),
f AS (SELECT participant_id, min((visit_datetime, visit_id)) AS first FROM k WHERE visit_datetime IS NOT NULL
      GROUP BY participant_id)
SELECT k.visit_id, list_filter([
    CASE WHEN k.think_had_covid = 'No' AND k.think_had_covid_date IS NOT NULL THEN 'date without event' END,
    CASE WHEN k.visit_datetime IS NOT NULL AND (k.visit_datetime, k.visit_id) = f.first AND k.work_status IS NULL
         THEN 'first visit unanswered' END,
    CASE WHEN k.swab_sample_barcode IS NULL AND k.blood_sample_barcode IS NULL
          AND k.visit_datetime > k.fd + INTERVAL 2 DAY THEN 'late barcode-less visit' END],
    lambda x: x IS NOT NULL) AS errors
FROM k LEFT JOIN f ON f.participant_id = k.participant_id
