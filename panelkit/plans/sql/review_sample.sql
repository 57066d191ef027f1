WITH v AS (SELECT visit_id, min(work_sector) AS work_sector
           FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM visits) GROUP BY visit_id),
u AS (SELECT *, (CAST('0x' || substr(md5(concat_ws('|', '42', 'review_sample', visit_id)), 1, 8) AS UBIGINT) + 0.5)
                / 4294967296.0 AS u FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY work_sector ORDER BY u, visit_id) AS rn FROM u)
SELECT visit_id, work_sector, 0 AS review_decision FROM r WHERE rn <= 20
