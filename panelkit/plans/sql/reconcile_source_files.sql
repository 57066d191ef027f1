WITH l AS (SELECT DISTINCT source_file FROM visits
           WHERE NOT contains(source_file, '_resend') AND questionnaire_version BETWEEN 0 AND 3),
p AS (SELECT DISTINCT min(source_file) AS source_file FROM visits GROUP BY
        visit_id, participant_id, household_id, questionnaire_version, visit_datetime, visit_status,
        window_id, window_start, window_end, form_start_datetime, survey_completed_datetime, survey_flushed,
        swab_sample_barcode, swab_barcode_correct, swab_barcode_entered, blood_sample_barcode, swab_taken_datetime, blood_taken_datetime,
        work_status, work_main_job_title, work_main_job_role, work_sector, work_direct_contact, symptom_fever,
        symptom_cough, symptom_fatigue, symptom_loss_of_taste, symptom_headache, symptoms_selected, think_had_covid,
        think_had_covid_date, contact_known_type, contact_known_date, vaccine_doses, vaccine_type_1, vaccine_type_other_1,
        vaccine_date_1, vaccine_type_2, vaccine_type_other_2, vaccine_date_2, vaccine_type_3, vaccine_type_other_3,
        vaccine_date_3, member_age_1, member_age_2, member_age_3, member_age_4, response_language,
        free_text_comment)
SELECT coalesce(l.source_file, p.source_file) AS source_file,
  CASE WHEN l.source_file IS NOT NULL AND p.source_file IS NOT NULL THEN 'processed'
       WHEN l.source_file IS NOT NULL THEN 'unprocessed' ELSE 'missing' END AS status
FROM l FULL OUTER JOIN p ON l.source_file = p.source_file
