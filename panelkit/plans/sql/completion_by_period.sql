WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits
           WHERE questionnaire_version IN (3, 4) AND window_start IS NOT NULL),
a AS (SELECT min(CAST(window_start AS DATE)) AS anchor FROM v),
c AS (SELECT CAST(a.anchor + CAST(28 * floor(date_diff('day', a.anchor, CAST(window_start AS DATE)) / 28) AS INTEGER)
               AS DATE) AS g,
        survey_completed_datetime IS NOT NULL AS f,
        survey_completed_datetime IS NULL AND coalesce(survey_flushed, FALSE) AS p,
        date_diff('day', CAST(window_start AS DATE), CAST(survey_completed_datetime AS DATE)) + 1 AS fd,
        date_diff('day', CAST(window_start AS DATE), CAST(form_start_datetime AS DATE)) + 1 AS pd
      FROM v, a),
g AS (SELECT g, count(*) AS window_rows FROM c GROUP BY g),
days AS (SELECT unnest(range(1, 15)) AS day)
SELECT g.g AS period_start, CAST(days.day AS INTEGER) AS day,
  (SELECT count(*) FROM c WHERE c.g = g.g AND c.f AND c.fd = days.day) AS full,
  (SELECT count(*) FROM c WHERE c.g = g.g AND c.p AND c.pd = days.day) AS partial,
  (SELECT count(*) FROM c WHERE c.g = g.g AND c.f AND c.fd = days.day) / g.window_rows AS full_rate,
  (SELECT count(*) FROM c WHERE c.g = g.g AND c.p AND c.pd = days.day) / g.window_rows AS partial_rate,
  g.window_rows
FROM g, days
