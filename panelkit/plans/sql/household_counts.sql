SELECT p.participant_id, p.household_id,
  (SELECT count(DISTINCT q.participant_id) FROM participants q WHERE q.household_id = p.household_id)
    AS household_members,
  (SELECT count(DISTINCT v.visit_id) FROM visits v WHERE v.household_id = p.household_id) AS household_visits
FROM participants p
