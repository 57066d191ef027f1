WITH h AS (
  SELECT h.household_id, coalesce(n.region_code, o.region_code) AS region_code
  FROM households h LEFT JOIN areas n ON n.lsoa_code = h.lsoa_code
  LEFT JOIN (SELECT old_lsoa_code, arg_min(region_code, lsoa_code) AS region_code FROM areas GROUP BY 1) o ON o.old_lsoa_code = h.lsoa_code
), w AS (
  SELECT participant_id, work_status FROM visits WHERE work_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY visit_datetime DESC NULLS LAST, visit_id DESC, work_status DESC) = 1
), p AS (
  SELECT region_code, CASE WHEN count(*) OVER (PARTITION BY household_id) > 4 THEN '5+' ELSE count(*) OVER (PARTITION BY household_id)::VARCHAR END AS household_size,
         CASE WHEN work_status IN ('Self-employed', 'Furloughed (temporarily not working)') THEN 'Employed' ELSE coalesce(work_status, 'Unknown') END AS work_group,
         CASE WHEN date_of_birth::DATE <> '1900-01-01' AND NOT coalesce(date_of_birth > enrolment_datetime, false) THEN date_of_birth END AS born
  FROM participants LEFT JOIN h USING (household_id) LEFT JOIN w USING (participant_id)
), r AS (
  SELECT region_code, household_size, work_group, count(*) AS n FROM p WHERE born IS NULL GROUP BY ALL
), d AS (
  SELECT region_code, household_size, work_group, 'month' AS part, month(born) AS value, count(*) AS k FROM p WHERE born IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT region_code, household_size, work_group, 'year' AS part, year(born) AS value, count(*) AS k FROM p WHERE born IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT r.*, part, value, k, (r.region_code IS DISTINCT FROM d.region_code)::INT + (r.household_size <> d.household_size)::INT + (r.work_group <> d.work_group)::INT AS far
  FROM r CROSS JOIN d
), pool AS (
  SELECT *, sum(k) OVER (PARTITION BY region_code, household_size, work_group, part)::BIGINT AS total
  FROM (SELECT * FROM pairs QUALIFY far = min(far) OVER (PARTITION BY region_code, household_size, work_group))
), q AS (
  SELECT *, n - sum(n * k // total) OVER (PARTITION BY region_code, household_size, work_group, part) AS over FROM pool
)
SELECT region_code, household_size, work_group, part, CAST(value AS INTEGER) AS value, n AS recipients, sum(n * k) / any_value(total) AS expected,
       CAST(sum(n * k // total) AS BIGINT) AS certain,
       CAST(sum(n * k // total) + least(count(*) FILTER (n * k % total > 0), any_value(over)) AS BIGINT) AS at_most
FROM q GROUP BY region_code, household_size, work_group, part, value, n
