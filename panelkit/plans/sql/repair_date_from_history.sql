WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
c AS (SELECT participant_id, think_had_covid_date AS d FROM v
      WHERE CAST(think_had_covid_date AS DATE) <= CAST(visit_datetime AS DATE))
SELECT v.visit_id, v.participant_id,
  CASE WHEN CAST(v.think_had_covid_date AS DATE) > CAST(v.visit_datetime AS DATE) THEN
    coalesce((SELECT max(c.d) FROM c WHERE c.participant_id = v.participant_id
                AND month(c.d) = month(v.think_had_covid_date) AND day(c.d) = day(v.think_had_covid_date)
                AND CAST(c.d AS DATE) <= CAST(v.visit_datetime AS DATE)), v.think_had_covid_date)
  ELSE v.think_had_covid_date END AS think_had_covid_date
FROM v
