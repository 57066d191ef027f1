WITH s AS (
  SELECT participant_id, CAST(unnest([vaccine_date_1, vaccine_date_2, vaccine_date_3]) AS DATE) AS d FROM visits
), b AS (
  SELECT participant_id, d, date_diff('day', min(d) OVER (PARTITION BY participant_id), d) // 16 AS bin FROM s WHERE d IS NOT NULL
), g AS (
  SELECT participant_id, min(d) AS dose_date, CAST(row_number() OVER w AS INTEGER) AS dose_group
  FROM b GROUP BY participant_id, bin WINDOW w AS (PARTITION BY participant_id ORDER BY bin)
)
SELECT participant_id, dose_group, dose_date,
       date_diff('day', lag(dose_date) OVER w, dose_date) AS gap_days,
       date_diff('day', first_value(dose_date) OVER w, dose_date) AS days_since_first
FROM g WINDOW w AS (PARTITION BY participant_id ORDER BY dose_group)
