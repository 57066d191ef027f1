WITH pt AS (
  SELECT id, target_column_name AS t, list({o: old_value, n: new_value} ORDER BY new_value DESC NULLS LAST) AS l
  FROM (SELECT DISTINCT id, target_column_name, old_value, new_value FROM cell_patches
        WHERE dataset_name = 'participant_register' AND id_column_name = 'participant_id')
  GROUP BY id, target_column_name),
p AS (
  SELECT q.participant_id,
    CASE WHEN len(list_filter(hh.l, lambda x: x.o IS NOT DISTINCT FROM CAST(q.household_id AS VARCHAR))) > 0 THEN TRY_CAST(list_filter(hh.l, lambda x: x.o IS NOT DISTINCT FROM CAST(q.household_id AS VARCHAR))[1].n AS BIGINT) ELSE q.household_id END AS household_id,
    CASE WHEN len(list_filter(st.l, lambda x: x.o IS NOT DISTINCT FROM q.participant_status)) > 0 THEN list_filter(st.l, lambda x: x.o IS NOT DISTINCT FROM q.participant_status)[1].n
         ELSE q.participant_status END AS participant_status,
    CASE WHEN len(list_filter(co.l, lambda x: x.o IS NOT DISTINCT FROM q.cohort)) > 0 THEN list_filter(co.l, lambda x: x.o IS NOT DISTINCT FROM q.cohort)[1].n ELSE q.cohort END AS cohort,
    CASE WHEN len(list_filter(sx.l, lambda x: x.o IS NOT DISTINCT FROM q.sex)) > 0 THEN list_filter(sx.l, lambda x: x.o IS NOT DISTINCT FROM q.sex)[1].n ELSE q.sex END AS sex,
    CASE WHEN len(list_filter(et.l, lambda x: x.o IS NOT DISTINCT FROM q.ethnicity)) > 0 THEN list_filter(et.l, lambda x: x.o IS NOT DISTINCT FROM q.ethnicity)[1].n ELSE q.ethnicity END AS ethnicity,
    q.date_of_birth, q.enrolment_datetime, q.withdrawal_datetime
  FROM participants q
  LEFT JOIN pt hh ON hh.id = CAST(q.participant_id AS VARCHAR) AND hh.t = 'household_id'
  LEFT JOIN pt st ON st.id = CAST(q.participant_id AS VARCHAR) AND st.t = 'participant_status'
  LEFT JOIN pt co ON co.id = CAST(q.participant_id AS VARCHAR) AND co.t = 'cohort'
  LEFT JOIN pt sx ON sx.id = CAST(q.participant_id AS VARCHAR) AND sx.t = 'sex'
  LEFT JOIN pt et ON et.id = CAST(q.participant_id AS VARCHAR) AND et.t = 'ethnicity'),
g AS (
  SELECT *,
    CASE WHEN ethnicity IN ('White British', 'White Irish', 'Any other white background') THEN 'White'
         WHEN ethnicity IN ('Indian', 'Pakistani', 'Bangladeshi', 'Chinese') THEN 'Asian'
         WHEN ethnicity IN ('African', 'Caribbean') THEN 'Black'
         WHEN starts_with(ethnicity, 'Mixed') THEN 'Mixed'
         WHEN ethnicity IN ('Arab', 'Any other ethnic group') THEN 'Other' END AS ethnicity_group
  FROM p)
SELECT participant_id, household_id,
  CASE lower(trim(participant_status)) WHEN 'active' THEN 'Active' WHEN 'withdrawn' THEN 'Withdrawn'
       WHEN 'completed' THEN 'Completed' END AS participant_status,
  cohort,
  CASE lower(trim(sex)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'f' THEN 'Female' END AS sex,
  ethnicity, ethnicity_group,
  CASE WHEN ethnicity_group = 'White' THEN 'White' WHEN ethnicity_group IS NOT NULL THEN 'Non-White' END
    AS ethnicity_white,
  date_of_birth, enrolment_datetime, withdrawal_datetime
FROM g
