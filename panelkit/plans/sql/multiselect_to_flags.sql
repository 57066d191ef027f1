WITH v AS (SELECT DISTINCT visit_id, source_file, symptoms_selected FROM visits),
a AS (SELECT *, list_transform(string_split(symptoms_selected, ';'), lambda x: trim(x)) AS opts FROM v)
SELECT visit_id, source_file,
  CASE WHEN list_contains(opts, 'Fever') THEN 'Yes' END AS sel_fever,
  CASE WHEN list_contains(opts, 'Cough') THEN 'Yes' END AS sel_cough,
  CASE WHEN list_contains(opts, 'Fatigue') THEN 'Yes' END AS sel_fatigue,
  CASE WHEN list_contains(opts, 'Loss of taste') THEN 'Yes' END AS sel_loss_of_taste,
  CASE WHEN list_contains(opts, 'Headache') THEN 'Yes' END AS sel_headache,
  CASE WHEN list_contains(opts, 'Sore throat') THEN 'Yes' END AS sel_sore_throat,
  CASE WHEN list_contains(opts, 'None of these') THEN 'Yes' END AS sel_none_of_these
FROM a
