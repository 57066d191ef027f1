WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
a AS (SELECT participant_id, count(work_sector) AS answered,
             count(*) FILTER (WHERE work_sector = 'Health care') AS qualifying
      FROM v GROUP BY participant_id)
SELECT participant_id, answered, qualifying,
  CASE WHEN answered > 0 THEN qualifying >= 0.3 * answered END AS ever_health_care
FROM a
