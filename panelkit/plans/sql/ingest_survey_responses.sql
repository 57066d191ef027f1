WITH r AS (SELECT *, try_strptime(regexp_replace(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^.*_(\d{4}-?\d{2}-?\d{2})', 1), '-', '', 'g'), '%Y%m%d') AS file_date FROM visits),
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
      ORDER BY file_date NULLS LAST, source_file) AS rn FROM r),
k AS (SELECT * EXCLUDE (rn) FROM o WHERE rn = 1),
pt AS (SELECT id, target_column_name AS t, list({o: old_value, n: new_value} ORDER BY new_value DESC NULLS LAST) AS l
       FROM (SELECT DISTINCT id, target_column_name, old_value, new_value FROM cell_patches
             WHERE dataset_name = 'survey_responses' AND id_column_name = 'visit_id')
       GROUP BY id, target_column_name)
SELECT k.visit_id,
  CASE WHEN len(list_filter(p0.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.participant_id AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(p0.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.participant_id AS VARCHAR))[1].n AS BIGINT) ELSE k.participant_id END AS participant_id,
  CASE WHEN len(list_filter(p1.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.household_id AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(p1.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.household_id AS VARCHAR))[1].n AS BIGINT) ELSE k.household_id END AS household_id,
  CASE WHEN len(list_filter(p2.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.questionnaire_version AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(p2.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.questionnaire_version AS VARCHAR))[1].n AS INTEGER) ELSE k.questionnaire_version END AS questionnaire_version,
  CASE WHEN len(list_filter(p3.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.visit_datetime, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p3.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.visit_datetime, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.visit_datetime END AS visit_datetime,
  CASE WHEN len(list_filter(p4.l, lambda x: x.o IS NOT DISTINCT FROM k.visit_status)) > 0 THEN list_filter(p4.l, lambda x: x.o IS NOT DISTINCT FROM k.visit_status)[1].n ELSE k.visit_status END AS visit_status,
  CASE WHEN len(list_filter(p5.l, lambda x: x.o IS NOT DISTINCT FROM k.window_id)) > 0 THEN list_filter(p5.l, lambda x: x.o IS NOT DISTINCT FROM k.window_id)[1].n ELSE k.window_id END AS window_id,
  CASE WHEN len(list_filter(p6.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.window_start, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p6.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.window_start, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.window_start END AS window_start,
  CASE WHEN len(list_filter(p7.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.window_end, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p7.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.window_end, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.window_end END AS window_end,
  CASE WHEN len(list_filter(p8.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.form_start_datetime, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p8.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.form_start_datetime, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.form_start_datetime END AS form_start_datetime,
  CASE WHEN len(list_filter(p9.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.survey_completed_datetime, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p9.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.survey_completed_datetime, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.survey_completed_datetime END AS survey_completed_datetime,
  CASE WHEN len(list_filter(p10.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.survey_flushed AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(p10.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.survey_flushed AS VARCHAR))[1].n AS BOOLEAN) ELSE k.survey_flushed END AS survey_flushed,
  CASE WHEN len(list_filter(p11.l, lambda x: x.o IS NOT DISTINCT FROM k.swab_sample_barcode)) > 0 THEN list_filter(p11.l, lambda x: x.o IS NOT DISTINCT FROM k.swab_sample_barcode)[1].n ELSE k.swab_sample_barcode END AS swab_sample_barcode,
  CASE WHEN len(list_filter(p12.l, lambda x: x.o IS NOT DISTINCT FROM k.swab_barcode_correct)) > 0 THEN list_filter(p12.l, lambda x: x.o IS NOT DISTINCT FROM k.swab_barcode_correct)[1].n ELSE k.swab_barcode_correct END AS swab_barcode_correct,
  CASE WHEN len(list_filter(p13.l, lambda x: x.o IS NOT DISTINCT FROM k.swab_barcode_entered)) > 0 THEN list_filter(p13.l, lambda x: x.o IS NOT DISTINCT FROM k.swab_barcode_entered)[1].n ELSE k.swab_barcode_entered END AS swab_barcode_entered,
  CASE WHEN len(list_filter(p14.l, lambda x: x.o IS NOT DISTINCT FROM k.blood_sample_barcode)) > 0 THEN list_filter(p14.l, lambda x: x.o IS NOT DISTINCT FROM k.blood_sample_barcode)[1].n ELSE k.blood_sample_barcode END AS blood_sample_barcode,
  CASE WHEN len(list_filter(p15.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.swab_taken_datetime, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p15.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.swab_taken_datetime, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.swab_taken_datetime END AS swab_taken_datetime,
  CASE WHEN len(list_filter(p16.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.blood_taken_datetime, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p16.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.blood_taken_datetime, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.blood_taken_datetime END AS blood_taken_datetime,
  CASE WHEN len(list_filter(p17.l, lambda x: x.o IS NOT DISTINCT FROM k.work_status)) > 0 THEN list_filter(p17.l, lambda x: x.o IS NOT DISTINCT FROM k.work_status)[1].n ELSE k.work_status END AS work_status,
  CASE WHEN len(list_filter(p18.l, lambda x: x.o IS NOT DISTINCT FROM k.work_main_job_title)) > 0 THEN list_filter(p18.l, lambda x: x.o IS NOT DISTINCT FROM k.work_main_job_title)[1].n ELSE k.work_main_job_title END AS work_main_job_title,
  CASE WHEN len(list_filter(p19.l, lambda x: x.o IS NOT DISTINCT FROM k.work_main_job_role)) > 0 THEN list_filter(p19.l, lambda x: x.o IS NOT DISTINCT FROM k.work_main_job_role)[1].n ELSE k.work_main_job_role END AS work_main_job_role,
  CASE WHEN len(list_filter(p20.l, lambda x: x.o IS NOT DISTINCT FROM k.work_sector)) > 0 THEN list_filter(p20.l, lambda x: x.o IS NOT DISTINCT FROM k.work_sector)[1].n ELSE k.work_sector END AS work_sector,
  CASE WHEN len(list_filter(p21.l, lambda x: x.o IS NOT DISTINCT FROM k.work_direct_contact)) > 0 THEN list_filter(p21.l, lambda x: x.o IS NOT DISTINCT FROM k.work_direct_contact)[1].n ELSE k.work_direct_contact END AS work_direct_contact,
  CASE WHEN len(list_filter(p22.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_fever)) > 0 THEN list_filter(p22.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_fever)[1].n ELSE k.symptom_fever END AS symptom_fever,
  CASE WHEN len(list_filter(p23.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_cough)) > 0 THEN list_filter(p23.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_cough)[1].n ELSE k.symptom_cough END AS symptom_cough,
  CASE WHEN len(list_filter(p24.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_fatigue)) > 0 THEN list_filter(p24.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_fatigue)[1].n ELSE k.symptom_fatigue END AS symptom_fatigue,
  CASE WHEN len(list_filter(p25.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_loss_of_taste)) > 0 THEN list_filter(p25.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_loss_of_taste)[1].n ELSE k.symptom_loss_of_taste END AS symptom_loss_of_taste,
  CASE WHEN len(list_filter(p26.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_headache)) > 0 THEN list_filter(p26.l, lambda x: x.o IS NOT DISTINCT FROM k.symptom_headache)[1].n ELSE k.symptom_headache END AS symptom_headache,
  CASE WHEN len(list_filter(p27.l, lambda x: x.o IS NOT DISTINCT FROM k.symptoms_selected)) > 0 THEN list_filter(p27.l, lambda x: x.o IS NOT DISTINCT FROM k.symptoms_selected)[1].n ELSE k.symptoms_selected END AS symptoms_selected,
  CASE WHEN len(list_filter(p28.l, lambda x: x.o IS NOT DISTINCT FROM k.think_had_covid)) > 0 THEN list_filter(p28.l, lambda x: x.o IS NOT DISTINCT FROM k.think_had_covid)[1].n ELSE k.think_had_covid END AS think_had_covid,
  CASE WHEN len(list_filter(p29.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.think_had_covid_date, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p29.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.think_had_covid_date, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.think_had_covid_date END AS think_had_covid_date,
  CASE WHEN len(list_filter(p30.l, lambda x: x.o IS NOT DISTINCT FROM k.contact_known_type)) > 0 THEN list_filter(p30.l, lambda x: x.o IS NOT DISTINCT FROM k.contact_known_type)[1].n ELSE k.contact_known_type END AS contact_known_type,
  CASE WHEN len(list_filter(p31.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.contact_known_date, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p31.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.contact_known_date, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.contact_known_date END AS contact_known_date,
  CASE WHEN len(list_filter(p32.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.vaccine_doses AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(p32.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.vaccine_doses AS VARCHAR))[1].n AS INTEGER) ELSE k.vaccine_doses END AS vaccine_doses,
  CASE WHEN len(list_filter(p33.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_1)) > 0 THEN list_filter(p33.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_1)[1].n ELSE k.vaccine_type_1 END AS vaccine_type_1,
  CASE WHEN len(list_filter(p34.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_other_1)) > 0 THEN list_filter(p34.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_other_1)[1].n ELSE k.vaccine_type_other_1 END AS vaccine_type_other_1,
  CASE WHEN len(list_filter(p35.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.vaccine_date_1, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p35.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.vaccine_date_1, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.vaccine_date_1 END AS vaccine_date_1,
  CASE WHEN len(list_filter(p36.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_2)) > 0 THEN list_filter(p36.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_2)[1].n ELSE k.vaccine_type_2 END AS vaccine_type_2,
  CASE WHEN len(list_filter(p37.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_other_2)) > 0 THEN list_filter(p37.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_other_2)[1].n ELSE k.vaccine_type_other_2 END AS vaccine_type_other_2,
  CASE WHEN len(list_filter(p38.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.vaccine_date_2, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p38.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.vaccine_date_2, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.vaccine_date_2 END AS vaccine_date_2,
  CASE WHEN len(list_filter(p39.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_3)) > 0 THEN list_filter(p39.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_3)[1].n ELSE k.vaccine_type_3 END AS vaccine_type_3,
  CASE WHEN len(list_filter(p40.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_other_3)) > 0 THEN list_filter(p40.l, lambda x: x.o IS NOT DISTINCT FROM k.vaccine_type_other_3)[1].n ELSE k.vaccine_type_other_3 END AS vaccine_type_other_3,
  CASE WHEN len(list_filter(p41.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.vaccine_date_3, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p41.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.vaccine_date_3, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.vaccine_date_3 END AS vaccine_date_3,
  CASE WHEN len(list_filter(p42.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.member_age_1 AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(p42.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.member_age_1 AS VARCHAR))[1].n AS INTEGER) ELSE k.member_age_1 END AS member_age_1,
  CASE WHEN len(list_filter(p43.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.member_age_2 AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(p43.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.member_age_2 AS VARCHAR))[1].n AS INTEGER) ELSE k.member_age_2 END AS member_age_2,
  CASE WHEN len(list_filter(p44.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.member_age_3 AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(p44.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.member_age_3 AS VARCHAR))[1].n AS INTEGER) ELSE k.member_age_3 END AS member_age_3,
  CASE WHEN len(list_filter(p45.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.member_age_4 AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(p45.l, lambda x: x.o IS NOT DISTINCT FROM CAST(k.member_age_4 AS VARCHAR))[1].n AS INTEGER) ELSE k.member_age_4 END AS member_age_4,
  CASE WHEN len(list_filter(p46.l, lambda x: x.o IS NOT DISTINCT FROM k.response_language)) > 0 THEN list_filter(p46.l, lambda x: x.o IS NOT DISTINCT FROM k.response_language)[1].n ELSE k.response_language END AS response_language,
  CASE WHEN len(list_filter(p47.l, lambda x: x.o IS NOT DISTINCT FROM k.free_text_comment)) > 0 THEN list_filter(p47.l, lambda x: x.o IS NOT DISTINCT FROM k.free_text_comment)[1].n ELSE k.free_text_comment END AS free_text_comment,
  CASE WHEN len(list_filter(p48.l, lambda x: x.o IS NOT DISTINCT FROM k.source_file)) > 0 THEN list_filter(p48.l, lambda x: x.o IS NOT DISTINCT FROM k.source_file)[1].n ELSE k.source_file END AS source_file,
  CASE WHEN len(list_filter(p49.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.file_date, '%Y-%m-%d %H:%M:%S'))) > 0 THEN TRY_CAST(list_filter(p49.l, lambda x: x.o IS NOT DISTINCT FROM strftime(k.file_date, '%Y-%m-%d %H:%M:%S'))[1].n AS TIMESTAMP) ELSE k.file_date END AS file_date
FROM k
LEFT JOIN pt p0 ON p0.id = k.visit_id AND p0.t = 'participant_id'
LEFT JOIN pt p1 ON p1.id = k.visit_id AND p1.t = 'household_id'
LEFT JOIN pt p2 ON p2.id = k.visit_id AND p2.t = 'questionnaire_version'
LEFT JOIN pt p3 ON p3.id = k.visit_id AND p3.t = 'visit_datetime'
LEFT JOIN pt p4 ON p4.id = k.visit_id AND p4.t = 'visit_status'
LEFT JOIN pt p5 ON p5.id = k.visit_id AND p5.t = 'window_id'
LEFT JOIN pt p6 ON p6.id = k.visit_id AND p6.t = 'window_start'
LEFT JOIN pt p7 ON p7.id = k.visit_id AND p7.t = 'window_end'
LEFT JOIN pt p8 ON p8.id = k.visit_id AND p8.t = 'form_start_datetime'
LEFT JOIN pt p9 ON p9.id = k.visit_id AND p9.t = 'survey_completed_datetime'
LEFT JOIN pt p10 ON p10.id = k.visit_id AND p10.t = 'survey_flushed'
LEFT JOIN pt p11 ON p11.id = k.visit_id AND p11.t = 'swab_sample_barcode'
LEFT JOIN pt p12 ON p12.id = k.visit_id AND p12.t = 'swab_barcode_correct'
LEFT JOIN pt p13 ON p13.id = k.visit_id AND p13.t = 'swab_barcode_entered'
LEFT JOIN pt p14 ON p14.id = k.visit_id AND p14.t = 'blood_sample_barcode'
LEFT JOIN pt p15 ON p15.id = k.visit_id AND p15.t = 'swab_taken_datetime'
LEFT JOIN pt p16 ON p16.id = k.visit_id AND p16.t = 'blood_taken_datetime'
LEFT JOIN pt p17 ON p17.id = k.visit_id AND p17.t = 'work_status'
LEFT JOIN pt p18 ON p18.id = k.visit_id AND p18.t = 'work_main_job_title'
LEFT JOIN pt p19 ON p19.id = k.visit_id AND p19.t = 'work_main_job_role'
LEFT JOIN pt p20 ON p20.id = k.visit_id AND p20.t = 'work_sector'
LEFT JOIN pt p21 ON p21.id = k.visit_id AND p21.t = 'work_direct_contact'
LEFT JOIN pt p22 ON p22.id = k.visit_id AND p22.t = 'symptom_fever'
LEFT JOIN pt p23 ON p23.id = k.visit_id AND p23.t = 'symptom_cough'
LEFT JOIN pt p24 ON p24.id = k.visit_id AND p24.t = 'symptom_fatigue'
LEFT JOIN pt p25 ON p25.id = k.visit_id AND p25.t = 'symptom_loss_of_taste'
LEFT JOIN pt p26 ON p26.id = k.visit_id AND p26.t = 'symptom_headache'
LEFT JOIN pt p27 ON p27.id = k.visit_id AND p27.t = 'symptoms_selected'
LEFT JOIN pt p28 ON p28.id = k.visit_id AND p28.t = 'think_had_covid'
LEFT JOIN pt p29 ON p29.id = k.visit_id AND p29.t = 'think_had_covid_date'
LEFT JOIN pt p30 ON p30.id = k.visit_id AND p30.t = 'contact_known_type'
LEFT JOIN pt p31 ON p31.id = k.visit_id AND p31.t = 'contact_known_date'
LEFT JOIN pt p32 ON p32.id = k.visit_id AND p32.t = 'vaccine_doses'
LEFT JOIN pt p33 ON p33.id = k.visit_id AND p33.t = 'vaccine_type_1'
LEFT JOIN pt p34 ON p34.id = k.visit_id AND p34.t = 'vaccine_type_other_1'
LEFT JOIN pt p35 ON p35.id = k.visit_id AND p35.t = 'vaccine_date_1'
LEFT JOIN pt p36 ON p36.id = k.visit_id AND p36.t = 'vaccine_type_2'
LEFT JOIN pt p37 ON p37.id = k.visit_id AND p37.t = 'vaccine_type_other_2'
LEFT JOIN pt p38 ON p38.id = k.visit_id AND p38.t = 'vaccine_date_2'
LEFT JOIN pt p39 ON p39.id = k.visit_id AND p39.t = 'vaccine_type_3'
LEFT JOIN pt p40 ON p40.id = k.visit_id AND p40.t = 'vaccine_type_other_3'
LEFT JOIN pt p41 ON p41.id = k.visit_id AND p41.t = 'vaccine_date_3'
LEFT JOIN pt p42 ON p42.id = k.visit_id AND p42.t = 'member_age_1'
LEFT JOIN pt p43 ON p43.id = k.visit_id AND p43.t = 'member_age_2'
LEFT JOIN pt p44 ON p44.id = k.visit_id AND p44.t = 'member_age_3'
LEFT JOIN pt p45 ON p45.id = k.visit_id AND p45.t = 'member_age_4'
LEFT JOIN pt p46 ON p46.id = k.visit_id AND p46.t = 'response_language'
LEFT JOIN pt p47 ON p47.id = k.visit_id AND p47.t = 'free_text_comment'
LEFT JOIN pt p48 ON p48.id = k.visit_id AND p48.t = 'source_file'
LEFT JOIN pt p49 ON p49.id = k.visit_id AND p49.t = 'file_date'
