SELECT household_id, row_number() OVER (ORDER BY household_id) AS household_seq
FROM (SELECT household_id FROM households UNION SELECT household_id FROM participants UNION SELECT household_id FROM visits)
WHERE household_id IS NOT NULL
