WITH due AS (
  SELECT l.dataset_name, l.separator, l.header, f.file_path,
         list_filter(string_split_regex(f.content, '\r?\n'), lambda x: regexp_matches(x, '\S')) AS lines
  FROM landing_files f JOIN file_layouts l ON starts_with(f.file_path, l.folder)
  WHERE f.file_path NOT IN (SELECT file_path FROM prior_ledger WHERE error IS NOT NULL OR currently_processed)
), checked AS (
  SELECT *, list_transform(lines, lambda x: len(string_split(regexp_replace(x, '"[^"]*"', '', 'g'), separator))) AS fields
  FROM due
), judged AS (
  SELECT *, CASE WHEN len(lines) = 0 THEN 'empty file' WHEN lines[1] <> header THEN 'wrong header'
                 WHEN len(list_distinct(fields)) > 1 THEN 'wrong field count' END AS error
  FROM checked
)
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM prior_ledger) AS run_id, dataset_name, file_path,
       CASE WHEN error IS NULL THEN len(lines) - 1 END AS row_count, error,
       CASE WHEN error IS NULL THEN true END AS currently_processed
FROM judged
