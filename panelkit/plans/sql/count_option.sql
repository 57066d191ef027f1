SELECT 'work_status' AS column_name, work_status AS value, count(*) AS occurrences FROM visits GROUP BY 2
UNION ALL
SELECT 'think_had_covid', think_had_covid, count(*) FROM visits GROUP BY 2
