WITH h AS (SELECT household_id, upper(regexp_replace(postcode, '[^A-Za-z0-9]', '', 'g')) AS t FROM households)
SELECT household_id,
  CASE WHEN length(t) BETWEEN 5 AND 7 THEN rpad(substr(t, 1, length(t) - 3), 4, ' ') || right(t, 3) END
    AS postcode_clean,
  CASE WHEN length(t) BETWEEN 5 AND 7 THEN substr(t, 1, length(t) - 3) END AS postcode_outward
FROM h
