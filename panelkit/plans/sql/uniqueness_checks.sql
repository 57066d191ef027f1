SELECT visit_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files FROM visits
GROUP BY visit_id HAVING count(*) >= 2
