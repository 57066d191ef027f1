"""The blocked scan must give the same answer as a plain window, whatever the block size."""

import pytest
from pyspark.sql import functions as F

from panelkit import panel as pk
from panelkit.panel import Panel
from panelkit.plans.tables import dated_visits

from oracle import rows_of_spark

PANEL = Panel("participant_id", ("visit_datetime", "visit_id"))


def _aggs():
    fever = F.when(F.col("symptom_fever") == "Yes", 1).otherwise(0)
    return [
        pk.last_value("work_status", "last_ws"),
        pk.next_value("work_sector", "next_sector"),
        pk.entity_last("work_status", "newest_ws"),
        pk.running_sum(fever, "fevers"),
        pk.running_max("vaccine_doses", "max_doses"),
        pk.running_min("vaccine_doses", "min_doses"),
        pk.future_min("vaccine_doses", "fmin_doses"),
        pk.future_max("vaccine_doses", "fmax_doses"),
        pk.row_number("rn"),
        pk.previous_row(F.struct("work_status", "visit_id"), "prev"),
        pk.following_row("visit_id", "next_visit"),
        pk.entity_min("visit_datetime", "first_visit"),
        pk.entity_max("visit_datetime", "last_visit"),
        pk.entity_sum(fever, "all_fevers"),
        pk.entity_count("n_visits"),
    ]


@pytest.mark.parametrize("rows_per_block", [7, 50, 300])
def test_blocked_scan_equals_plain_window(spark, sf001, rows_per_block):
    v = dated_visits(spark, sf001).select(
        "participant_id", "visit_id", "visit_datetime", "work_status", "work_sector", "symptom_fever", "vaccine_doses"
    )
    plain = pk.scan(v, PANEL, _aggs(), rows_per_block=10**9)
    blocked = pk.scan(v, PANEL, _aggs(), rows_per_block=rows_per_block)
    assert rows_of_spark(blocked.select(*plain.columns)) == rows_of_spark(plain)


def test_scan_on_small_made_up_panel(spark):
    # Made-up rows: two entities, ties on time broken by the id, NULL values and a NULL time.
    rows = [
        (1, "2021-01-01 00:00:00", "a", None),
        (1, "2021-01-01 00:00:00", "b", "x"),
        (1, "2021-02-01 00:00:00", "c", None),
        (1, None, "0", "w"),
        (2, "2021-01-05 00:00:00", "d", None),
    ]
    df = spark.createDataFrame(rows, "e long, t string, id string, v string").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    out = pk.scan(df, Panel("e", ("t", "id")), [pk.last_value("v", "lv"), pk.row_number("rn")], rows_per_block=2)
    got = {r["id"]: (r["lv"], r["rn"]) for r in out.collect()}
    assert got == {"0": ("w", 1), "a": ("w", 2), "b": ("x", 3), "c": ("x", 4), "d": (None, 1)}
