WITH located AS (
  SELECT l.dataset_name, l.latest_only, f.file_path,
         regexp_extract(f.file_path, '_(\d{4}-\d{2}-\d{2}|\d{8})(?:[_T]((?:[01]\d|2[0-3])[0-5]\d[0-5]\d))?(?:\.[^./]*)?$', ['d', 't']) AS x
  FROM landing_files f JOIN file_layouts l ON starts_with(f.file_path, l.folder)
), dated AS (
  SELECT dataset_name, latest_only, file_path,
         try_strptime(replace(x.d, '-', '') || CASE WHEN x.t = '' THEN '000000' ELSE x.t END, '%Y%m%d%H%M%S') AS file_datetime
  FROM located
), sound AS (
  SELECT * FROM dated
  WHERE file_datetime::DATE BETWEEN '2021-01-01' AND '2022-12-31'
    AND file_path NOT IN (SELECT file_path FROM prior_ledger WHERE error IS NOT NULL)
), chosen AS (
  SELECT * FROM sound
  QUALIFY NOT latest_only OR row_number() OVER (PARTITION BY dataset_name ORDER BY file_datetime DESC, file_path DESC) = 1
)
SELECT dataset_name, file_path, file_datetime FROM chosen
WHERE file_path NOT IN (SELECT file_path FROM prior_ledger WHERE currently_processed)
