SELECT household_id,
  CASE WHEN sample_date = (SELECT max(sample_date) FROM households)
        AND sample_batch = (SELECT max(sample_batch) FROM households) THEN 'new' ELSE 'previous' END AS sample_type
FROM households
