SELECT questionnaire_version, visit_status, count(*) AS n_rows, count(DISTINCT participant_id) AS n_participants,
  max(visit_datetime) AS last_visit, avg(vaccine_doses) AS mean_doses
FROM visits GROUP BY 1, 2
