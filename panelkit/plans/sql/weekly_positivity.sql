WITH v AS (SELECT DISTINCT * EXCLUDE (source_file) FROM visits),
r AS (SELECT upper(trim(swab_sample_barcode)) AS b, bool_or(lower(trim(result)) = 'positive') AS p FROM swab_results
      WHERE lower(trim(result)) IN ('positive', 'negative') GROUP BY 1),
a AS (SELECT lsoa_code AS k, country_name FROM areas UNION ALL
      SELECT old_lsoa_code, arg_min(country_name, lsoa_code) FROM areas
      WHERE old_lsoa_code IS NOT NULL AND old_lsoa_code NOT IN (SELECT lsoa_code FROM areas) GROUP BY 1),
t AS (SELECT a.country_name, CAST(date_trunc('week', coalesce(swab_taken_datetime, visit_datetime)) AS DATE) AS week_start,
        CAST(r.p AS INTEGER) AS p, h.previous_design_weight AS w
      FROM v JOIN r ON r.b = upper(trim(v.swab_sample_barcode)) LEFT JOIN households h USING (household_id)
      LEFT JOIN a ON a.k = h.lsoa_code
      WHERE coalesce(swab_taken_datetime, visit_datetime) IS NOT NULL)
SELECT country_name, week_start, count(*) AS tested, CAST(sum(p) AS BIGINT) AS positive, sum(p) / count(*) AS positivity,
  sum(w * p) / nullif(sum(w), 0) AS weighted_positivity
FROM t GROUP BY ALL
