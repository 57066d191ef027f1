WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
r AS (SELECT *, row_number() OVER (PARTITION BY participant_id
        ORDER BY questionnaire_version, visit_datetime NULLS FIRST, visit_id) AS rk FROM v),
n AS (SELECT participant_id, arg_max(response_language, rk) AS lang, max(rk) AS top
      FROM r WHERE response_language IS NOT NULL GROUP BY participant_id)
SELECT r.visit_id, r.participant_id, CASE WHEN r.rk <= n.top THEN n.lang END AS response_language
FROM r LEFT JOIN n USING (participant_id)
