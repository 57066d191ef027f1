WITH v AS (SELECT DISTINCT visit_id, source_file, symptom_fever, symptom_cough, symptom_fatigue,
             symptom_loss_of_taste, symptom_headache, symptoms_selected FROM visits),
a AS (SELECT *,
  CAST((symptom_fever IS NOT DISTINCT FROM 'Yes') AS INTEGER) + CAST((symptom_cough IS NOT DISTINCT FROM 'Yes') AS INTEGER)
  + CAST((symptom_fatigue IS NOT DISTINCT FROM 'Yes') AS INTEGER)
  + CAST((symptom_loss_of_taste IS NOT DISTINCT FROM 'Yes') AS INTEGER)
  + CAST((symptom_headache IS NOT DISTINCT FROM 'Yes') AS INTEGER) AS n,
  coalesce(len(list_filter(list_transform(string_split(symptoms_selected, ';'), lambda x: trim(x)),
                           lambda x: x <> '' AND x <> 'None of these')) > 0, FALSE) AS other
  FROM v)
SELECT visit_id, source_file, CAST(n AS INTEGER) AS symptom_count,
  CASE WHEN n > 0 OR other THEN 'Yes'
       WHEN coalesce(symptom_fever, symptom_cough, symptom_fatigue, symptom_loss_of_taste, symptom_headache,
                     symptoms_selected) IS NOT NULL THEN 'No' END AS any_symptom
FROM a
