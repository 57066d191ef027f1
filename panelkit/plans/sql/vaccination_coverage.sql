WITH s AS (
  SELECT participant_id, CAST(unnest([vaccine_date_1, vaccine_date_2, vaccine_date_3]) AS DATE) AS d FROM visits
), b AS (
  SELECT participant_id, d, date_diff('day', min(d) OVER (PARTITION BY participant_id), d) // 16 AS bin FROM s WHERE d IS NOT NULL
), g AS (
  SELECT participant_id, min(d) AS given, row_number() OVER (PARTITION BY participant_id ORDER BY bin) AS dose FROM b GROUP BY participant_id, bin
), h AS (
  SELECT h.household_id, h.previous_design_weight AS w, coalesce(n.country_name, o.country_name) AS country_name
  FROM households h LEFT JOIN areas n ON n.lsoa_code = h.lsoa_code
  LEFT JOIN (SELECT old_lsoa_code, arg_min(country_name, lsoa_code) AS country_name FROM areas GROUP BY 1) o ON o.old_lsoa_code = h.lsoa_code
), m AS (
  SELECT last_day(CAST(unnest(generate_series(DATE '2020-12-01', DATE '2023-03-01', INTERVAL 1 MONTH)) AS DATE)) AS month_end
), a AS (
  SELECT p.*, date_sub('year', CAST(date_of_birth AS DATE), DATE '2022-01-01') AS age FROM participants p
), p AS (
  SELECT month_end, country_name, w, k.dose, g.given <= month_end AS had,
    CASE WHEN date_of_birth::DATE > DATE '2022-01-01' THEN NULL WHEN age >= 70 THEN '70+' WHEN age >= 50 THEN '50-69'
         WHEN age >= 20 THEN '20-49' WHEN age >= 12 THEN '12-19' WHEN age >= 2 THEN '2-11' END AS age_band
  FROM a CROSS JOIN (SELECT unnest([1, 2, 3]) AS dose) k
  JOIN m ON enrolment_datetime::DATE <= month_end AND coalesce(withdrawal_datetime::DATE > month_end, true)
  LEFT JOIN h USING (household_id) LEFT JOIN g ON g.participant_id = a.participant_id AND g.dose = k.dose
)
SELECT month_end, country_name, age_band, CAST(dose AS INTEGER) AS dose, count(*) AS participants, count(*) FILTER (had) AS vaccinated,
       count(*) FILTER (had) / count(*) AS coverage, coalesce(sum(w) FILTER (had), 0) / nullif(sum(w), 0) AS weighted_coverage
FROM p GROUP BY ALL
