WITH rows AS (
  SELECT DISTINCT * FROM visits
), broken AS (
  SELECT visit_id, source_file, unnest([
    CASE WHEN visit_status IS NULL THEN {'rule': 'status given', 'column_name': 'visit_status', 'value': NULL::VARCHAR} END,
    CASE WHEN NOT regexp_full_match(blood_sample_barcode, 'BL[D-G][0-9]{8}') THEN {'rule': 'blood format', 'column_name': 'blood_sample_barcode', 'value': blood_sample_barcode} END,
    CASE WHEN NOT starts_with(swab_sample_barcode, 'SW') THEN {'rule': 'swab prefix', 'column_name': 'swab_sample_barcode', 'value': swab_sample_barcode} END,
    CASE WHEN vaccine_type_1 NOT IN ('Pfizer', 'AstraZeneca', 'Moderna') THEN {'rule': 'main vaccine', 'column_name': 'vaccine_type_1', 'value': vaccine_type_1} END,
    CASE WHEN member_age_1 NOT BETWEEN 2 AND 105 THEN {'rule': 'age range', 'column_name': 'member_age_1', 'value': member_age_1::VARCHAR} END,
    CASE WHEN think_had_covid_date < '2019-11-17' OR think_had_covid_date > visit_datetime
         THEN {'rule': 'illness date', 'column_name': 'think_had_covid_date', 'value': strftime(think_had_covid_date, '%Y-%m-%d')} END
  ]) AS b FROM rows
)
SELECT visit_id, source_file, b.rule AS rule, b.column_name AS column_name, b.value AS value FROM broken WHERE b IS NOT NULL
