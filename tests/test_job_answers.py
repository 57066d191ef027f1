"""Composite jobs over made-up visits, with answers written by hand."""

import datetime as dt

from panelkit.plans import composite, occupation, vaccines, weights

T = dt.datetime
OWN, OUTSIDE = "Living in your own home", "Outside your home"


def visit(i, day=T(2022, 3, 1, 9), **cells):
    return {"visit_id": f"v{i}", "participant_id": 1, "household_id": 1, "source_file": "f", "visit_datetime": day, **cells}


def by_id(df):
    return {r.visit_id: r for r in df.collect()}


def test_harmonise_versions(spark, tables):
    rows = [
        visit(1, questionnaire_version=0, work_status="Retired", visit_status="Completed", swab_sample_barcode="swb1234"),
        visit(2, questionnaire_version=3, swab_sample_barcode="SWB00000001", swab_barcode_correct="No", swab_barcode_entered="swc 00000002"),
        visit(3, questionnaire_version=4, symptoms_selected="Fever; Loss of taste", symptom_cough="Yes", work_status="Student"),
        visit(4, questionnaire_version=1, visit_status="nonsense", symptom_cough="Yes"),
    ]
    got = by_id(composite.harmonise_versions(spark, tables(visits=rows)))
    assert got["v1"].swab_sample_barcode == "SWB00001234" and got["v1"].visit_status == "Completed"
    assert got["v1"].work_status_v0 == composite.WORK_STATUS_V0["Retired"] and got["v1"].work_status_v2 == "Retired"
    assert got["v2"].swab_sample_barcode == "SWC00000002"
    assert (got["v3"].symptom_fever, got["v3"].symptom_cough, got["v3"].symptom_loss_of_taste) == ("Yes", "No", "Yes")
    assert got["v4"].visit_status is None and got["v4"].symptom_cough == "Yes"


def test_post_union_cleanup_and_job_history(spark, tables):
    first, later = T(2022, 1, 1), T(2022, 2, 1)
    rows = [
        visit(1, first, work_status="Employed", work_sector="Health care", work_direct_contact="Yes", vaccine_doses=1),
        visit(2, later, think_had_covid="Yes"),
        visit(3, T(2022, 3, 1), work_sector="Retail", work_direct_contact="Yes", think_had_covid="No"),
        visit(3, T(2022, 3, 2), work_sector="Retail"),
    ]
    patch = {"id_column_name": "visit_id", "id": "v1", "dataset_name": "survey_responses", "target_column_name": "vaccine_doses",
             "old_value": "1", "new_value": "2"}
    root = tables(visits=rows, cell_patches=[patch], participants=[{"participant_id": 1, "date_of_birth": T(1980, 1, 1)}])
    cleaned = composite.post_union_cleanup(spark, root).collect()
    assert {(r.visit_id, r.visit_id_repeated) for r in cleaned} == {("v1", False), ("v2", False), ("v3", True)}
    one = next(r for r in cleaned if r.visit_id == "v1")
    assert (one.vaccine_doses, one.vaccine_doses_original, one.unique_participant_response_id) == (2, 1, "1-v1")
    jobs = by_id(composite.job_history(spark, tables(visits=rows[:3])))
    assert (jobs["v2"].work_status, jobs["v2"].work_direct_contact, jobs["v2"].work_person_facing_now) == ("Employed", "Yes", "Yes")
    assert (jobs["v3"].work_status, jobs["v3"].work_direct_contact, jobs["v3"].work_person_facing_now) == ("Employed", None, "No")


def test_births_are_completed_from_donors_and_never_after_enrolment(spark, tables):
    homes = [{"household_id": i, "lsoa_code": "L1", "previous_design_weight": 1.0} for i in range(1, 8)]
    areas = [{"lsoa_code": "L1", "survey_area_code": "J1", "region_code": "R1", "country_name": "Wales"}]
    people = [
        {"participant_id": i, "household_id": i, "sex": "female", "ethnicity": "Indian", "date_of_birth": born, "enrolment_datetime": T(2020, 5, 10)}
        for i, born in enumerate([T(2020, 3, 1), T(2020, 4, 9), T(2020, 5, 1), None, T(1900, 1, 1), T(2021, 1, 1)], 1)
    ]
    people[3]["enrolment_datetime"] = T(2020, 3, 2)
    people.append({"participant_id": 7, "household_id": 99, "enrolment_datetime": T(2021, 1, 1)})
    root = tables(participants=people, households=homes, areas=areas, visits=[visit(1)])
    got = {r.participant_id: r for r in composite.impute_birth_date(spark, root).collect()}
    assert [got[i].date_of_birth_is_imputed for i in range(1, 8)] == [0, 0, 0, 1, 1, 1, 1]
    assert all(got[p["participant_id"]].date_of_birth <= p["enrolment_datetime"] for p in people)
    assert {got[i].date_of_birth.month for i in (4, 5, 6)} == {3, 4, 5}
    done = {r.participant_id: r for r in composite.complete_demographics(spark, root).collect()}
    assert len(done) == 7 and all(r.ethnicity == "Indian" and r.date_of_birth for r in done.values())
    assert (done[1].ethnicity_is_imputed, done[7].ethnicity_imputation_method, done[1].country_name) == (0, "nearest_donor", "Wales")


def test_dose_reports(spark, tables):
    first, second = T(2021, 2, 3), T(2021, 5, 4)
    rows = [
        visit(1, T(2021, 3, 1), vaccine_doses=1, vaccine_type_1="Pfizer", vaccine_date_1=first),
        visit(2, T(2021, 6, 1), vaccine_doses=2, vaccine_type_1="Don't know", vaccine_date_1=first, vaccine_type_2="Other",
              vaccine_type_other_2="pfizer biontech", vaccine_date_2=second),
    ]
    root = tables(visits=rows)
    best = {r.dose_group: r for r in vaccines.best_dose_report(spark, root).collect()}
    assert {k: (r.visit_id, r.vaccine_type) for k, r in best.items()} == {1: ("v1", "Pfizer"), 2: ("v2", "Other")}
    doses = sorted(vaccines.dose_history(spark, root).collect(), key=lambda r: r.dose_number)
    assert [(r.dose_number, r.vaccine_date, r.vaccine_type) for r in doses] == [(1, first, "Pfizer"), (2, second, "Pfizer")]
    coded = vaccines.code_vaccine_text(spark, root).collect()
    assert [(r.visit_id, r.slot, r.vaccine_type_coded) for r in coded] == [("v2", 2, "Pfizer")]


def test_classify_occupation(spark, tables):
    texts = [("Staff nurse", "hospital ward", "Yes"), ("care assistant", "nursing home", "No"), ("bus driver", None, "Yes"), (None, None, None)]
    rows = [visit(i, work_main_job_title=t, work_main_job_role=r, work_direct_contact=c) for i, (t, r, c) in enumerate(texts)]
    got = by_id(occupation.classify_occupation(spark, tables(visits=rows)))
    assert (got["v0"].roles, got["v0"].health_area, got["v0"].patient_facing) == (["nurse"], "hospital", "health_patient_facing")
    assert got["v1"].works_care_home and got["v1"].patient_facing == "social_care_not_client_facing"
    assert [got[f"v{i}"].patient_facing for i in (2, 3)] == ["other", "other"]


def test_subsample_weights(spark, tables):
    """Two new households share an area of 100; of the previous ones, none is in a tranche with too many eligible."""
    old, new = T(2021, 1, 1), T(2022, 1, 1)
    homes = [(1, new, 2, None), (2, new, 2, None), (3, old, 1, 30.0), (4, old, 1, 20.0)]
    rows = [
        {"household_id": i, "lsoa_code": "L1", "cohort": "swab", "sample_date": day, "sample_batch": batch, "previous_design_weight": w}
        for i, day, batch, w in homes
    ]
    areas = [{"lsoa_code": "L1", "survey_area_code": "J1", "households_current": 100, "households_previous": 90}]
    got = {r.household_id: r for r in weights.subsample_weights(spark, tables(households=rows, areas=areas)).collect()}
    # First phase: 50, 50, 30 and 20 of 150 scaled to 100.
    assert [round(got[i].raw_second_phase, 3) for i in (1, 2, 3, 4)] == [33.333, 33.333, 30.0, 20.0]
    assert abs(sum(float(r.second_phase_weight) for r in got.values()) - 100) < 1e-6
    assert abs(float(got[3].second_phase_weight) - 3000 / 116.6666667) < 1e-4
