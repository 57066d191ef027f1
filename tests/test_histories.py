"""Small made-up histories with answers written by hand."""

import datetime as dt
import re

from pyspark.sql import functions as F

from panelkit.functions.dates import parse_timestamp
from panelkit.operators import impute
from panelkit.plans import composite, ingest, occupation, weights
from panelkit.sources import sinks

DAY = dt.datetime(2022, 3, 1, 9)


def visit(i, **cells):
    return {"visit_id": f"v{i}", "participant_id": 1, "household_id": 1, "source_file": "f", "visit_datetime": DAY, **cells}


def test_care_staff_without_contact_keep_their_category(spark, tables):
    answers = [("Health care", "No"), ("Social care", "No"), ("Health care", "Yes"), ("Retail", "No"), (None, None)]
    rows = [visit(i, work_sector=s, work_direct_contact=c) for i, (s, c) in enumerate(answers)]
    root = tables(visits=rows, participants=[{"participant_id": 1, "date_of_birth": dt.datetime(1980, 1, 1)}])
    got = {r.visit_id: r for r in composite.combine_answers(spark, root).collect()}
    assert got["v0"].work_health_care == "Yes, health care, not patient-facing" and got["v0"].work_social_care == "No"
    assert got["v1"].work_social_care == "Yes, social care, not resident-facing"
    assert [got[f"v{i}"].work_person_facing_now for i in range(5)] == ["No", "No", "Yes", "No", None]
    assert got["v3"].work_health_care == "No" and got["v4"].work_health_care is None


def test_children_stay_students(spark, tables):
    rows = [visit(0, participant_id=1, work_main_job_title="retired"), visit(1, participant_id=2, work_main_job_title="retired")]
    people = [{"participant_id": i, "date_of_birth": dt.datetime(y, 1, 1)} for i, y in ((1, 2012), (2, 1950))]
    root = tables(visits=rows, participants=people)
    got = {r.visit_id: r.work_status_reclassified for r in occupation.reclassify_work_by_text(spark, root).collect()}
    assert got == {"v0": "Student", "v1": "Retired"}


def test_rows_of_unknown_versions_are_kept(spark, tables):
    root = tables(visits=[visit(i, questionnaire_version=n, window_id="w") for i, n in enumerate((0, 4, 9, None))])
    got = {r.visit_id: r.window_id for r in ingest.union_versions(spark, root).collect()}
    assert got == {"v0": None, "v1": "w", "v2": "w", "v3": "w"}


def test_times_do_not_move_with_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        df = spark.createDataFrame([("2021-03-28 01:30:00",), ("soon",), (None,)], "t string")
        got = df.select(parse_timestamp(F.col("t"), "yyyy-MM-dd HH:mm:ss")).collect()
        assert [r[0] for r in got] == [dt.datetime(2021, 3, 28, 1, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_both_phases_of_weights_are_checked(spark):
    rows = [(1, "A", 60.0, 50.0, 100), (2, "A", 40.0, 50.0, 100), (3, "B", 10.0, -5.0, 10), (4, "B", 0.0, None, 10)]
    schema = "household_id long, survey_area_code string, first_phase_weight double, second_phase_weight double, population long"
    got = {r.household_id: r for r in weights.with_weight_checks(spark.createDataFrame(rows, schema)).collect()}
    assert got[1].first_phase_passed and got[1].second_phase_passed and got[3].first_phase_passed
    assert not got[3].second_phase_passed
    assert (got[4].second_phase_sum, got[4].second_phase_negative, got[4].second_phase_missing) == (-5.0, 1, 1)


def test_loading_a_marked_file_again_clears_the_mark(spark):
    def loaded(*entries):
        rows = [(run, "d", "f", None, 1, None, mark) for run, mark in entries]
        return sinks.loaded_files(spark.createDataFrame(rows, sinks.LEDGER_SCHEMA), "d").count()

    assert loaded(("1", False)) == 1
    assert loaded(("1", False), ("2", True)) == 0
    assert loaded(("1", False), ("2", True), ("3", False)) == 1


def test_people_who_share_nothing_with_a_donor_are_filled_too(spark):
    rows = [(i, "a", "x", "red" if i % 4 else "blue") for i in range(40)] + [(100 + i, "b", "y", None) for i in range(8)]
    rows += [(200 + i, "a", None, None) for i in range(4)]
    df = spark.createDataFrame(rows, "id long, area string, sex string, colour string")
    got = impute.impute_nearest_donor(df, "colour", ["area", "sex"], key="id", seed=1).where("id >= 100").collect()
    far, near = ([r.colour for r in got if low <= r.id < low + 100] for low in (100, 200))
    assert sorted(far) == ["blue"] * 2 + ["red"] * 6 and sorted(near) == ["blue"] + ["red"] * 3
    some = impute.impute_nearest_donor(df, "colour", ["area", "sex"], key="id", seed=1, maximum_distance=1.0)
    assert some.where("colour is null").count() == 8
