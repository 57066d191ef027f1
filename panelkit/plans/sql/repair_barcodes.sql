WITH v AS (SELECT DISTINCT visit_id, source_file, swab_sample_barcode AS s, blood_sample_barcode AS b FROM visits),
p AS (SELECT *, upper(trim(s)) AS su, upper(trim(b)) AS bu FROM v),
q AS (SELECT *,
        substr(su, 1, 3) AS sp, regexp_extract(translate(substr(su, 4), 'OI', '01'), '(\d{0,8})$', 1) AS sd,
        substr(bu, 1, 3) AS bp, regexp_extract(translate(substr(bu, 4), 'OI', '01'), '(\d{0,8})$', 1) AS bd
      FROM p),
r AS (SELECT visit_id, source_file, s, b,
  CASE WHEN su IS NULL OR length(sd) < 4 OR regexp_full_match(sd, '0+') THEN NULL
       ELSE (CASE WHEN sp IN ('SWB', 'SWC', 'SWD', 'SWE') THEN sp ELSE 'SWB' END)
         || (CASE WHEN substr(lpad(sd, 8, '0'), 1, 1) IN ('0', '2', '7') THEN lpad(sd, 8, '0')
                  ELSE '0' || substr(lpad(sd, 8, '0'), 2) END) END AS sr,
  CASE WHEN bu IS NULL OR length(bd) < 4 OR regexp_full_match(bd, '0+') THEN NULL
       ELSE (CASE WHEN bp IN ('BLD', 'BLE', 'BLF', 'BLG') THEN bp ELSE 'BLD' END)
         || (CASE WHEN substr(lpad(bd, 8, '0'), 1, 1) IN ('0', '2', '7') THEN lpad(bd, 8, '0')
                  ELSE '0' || substr(lpad(bd, 8, '0'), 2) END) END AS br
  FROM q)
SELECT visit_id, source_file,
  sr AS swab_sample_barcode, CASE WHEN s IS NULL AND sr IS NULL THEN NULL ELSE s IS DISTINCT FROM sr END
    AS swab_barcode_edited,
  br AS blood_sample_barcode, CASE WHEN b IS NULL AND br IS NULL THEN NULL ELSE b IS DISTINCT FROM br END
    AS blood_barcode_edited
FROM r
