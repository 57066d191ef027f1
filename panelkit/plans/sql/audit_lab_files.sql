WITH e AS (SELECT ['Sample', 'Result', 'Date Tested', 'Lab ID', 'CH1-Cq', 'CH2-Cq', 'CH3-Cq', 'Void Reason'] AS exp),
l AS (SELECT file_path, line_no, line,
        length(regexp_replace(line, '"[^"]*"', '', 'g'))
          - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS fc
      FROM lab_file_lines),
k AS (SELECT l.file_path, bool_and(length(l.line) <= 2 OR l.fc = h.hfc) AS fok
      FROM l JOIN (SELECT file_path, max(CASE WHEN line_no = 1 THEN fc END) AS hfc FROM l GROUP BY 1) h
        ON l.file_path = h.file_path GROUP BY l.file_path),
s AS (SELECT h.file_path, string_split(h.hl, ',') AS hdr, coalesce(k.fok, FALSE) AS fok
      FROM (SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS hl FROM l GROUP BY 1) h
      JOIN k USING (file_path))
SELECT file_path, coalesce(hdr = exp, FALSE) AS header_ok, fok AS field_count_ok,
  list_filter(exp, lambda x: NOT coalesce(list_contains(hdr, x), FALSE)) AS missing_columns,
  coalesce(list_filter(hdr, lambda x: NOT list_contains(exp, x)), []) AS extra_columns,
  coalesce(hdr = exp, FALSE) AND fok AS accepted
FROM s, e
