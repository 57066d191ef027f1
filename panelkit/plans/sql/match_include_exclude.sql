WITH j AS (
  SELECT DISTINCT work_main_job_title, work_main_job_role,
         [upper(coalesce(work_main_job_title, '')), upper(coalesce(work_main_job_role, ''))] AS texts
  FROM visits
), r AS (
  SELECT work_main_job_title, work_main_job_role, unnest([
    {'rule': 'home_working',
     'required': len(list_filter(texts, lambda t: contains(t, 'WFH') OR contains(t, 'WORK') AND contains(t, 'FROM') AND contains(t, 'HOME'))) > 0,
     'forbidden': len(list_filter(texts, lambda t: contains(t, 'HOMELESS'))) > 0},
    {'rule': 'retired',
     'required': len(list_filter(texts, lambda t: contains(t, 'RETIRED'))) > 0,
     'forbidden': len(list_filter(texts, lambda t: regexp_matches(t, 'SEMI|PARTIALLY'))) > 0},
    {'rule': 'childcare',
     'required': len(list_filter(texts, lambda t: regexp_matches(t, 'CHILDMINDER|NURSERY|PLAYGROUP|CRECHE'))) > 0,
     'forbidden': len(list_filter(texts, lambda t: regexp_matches(t, 'TEACH|MANAGE|ASSISTANT'))) > 0},
    {'rule': 'health_support',
     'required': len(list_filter(texts, lambda t: regexp_matches(t, 'ASSISTANT|RECEPTION|ADMIN|TRAINEE') AND regexp_matches(t, 'HEALTH|HOSPITAL|CLINIC|DENTAL'))) > 0,
     'forbidden': len(list_filter(texts, lambda t: regexp_matches(t, 'COUNCIL|DISCHARGE|BUSINESS'))) > 0}]) AS x
  FROM j
)
SELECT work_main_job_title, work_main_job_role, x.rule AS rule, x.required AS required, x.forbidden AS forbidden,
       x.required AND NOT x.forbidden AS matched
FROM r
