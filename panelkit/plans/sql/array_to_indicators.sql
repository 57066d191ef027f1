WITH v AS (
  SELECT DISTINCT visit_id, source_file, symptoms_selected,
         list_transform(list_filter(list_transform(string_split(symptoms_selected, ';'), lambda x: trim(x)), lambda x: x <> ''),
                        lambda x: lower(regexp_replace('selected_' || x, '[^A-Za-z0-9]+', '_', 'g'))) AS own
  FROM visits
), n AS (
  SELECT DISTINCT unnest(own) AS column_name FROM v
)
SELECT visit_id, source_file, column_name,
       CASE WHEN list_contains(own, column_name) THEN 'Yes' WHEN symptoms_selected IS NOT NULL THEN 'No' END AS value
FROM v CROSS JOIN n
