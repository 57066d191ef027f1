WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits WHERE visit_datetime IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY visit_datetime DESC, visit_id DESC) AS rn
      FROM v)
SELECT participant_id, visit_id, visit_datetime, visit_status, work_status FROM r WHERE rn = 1
