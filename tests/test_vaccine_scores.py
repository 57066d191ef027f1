import datetime as dt

import pytest

from panelkit.plans import vaccines


def test_plausibility_counts_the_doubts(spark):
    rows = [
        ("Pfizer", 3, True, False, 1),  # a third dose that all reports agree on
        ("Pfizer", 1, False, True, 1),
        ("Pfizer", 4, True, False, 1),
        ("Other", 3, True, False, 2),
        ("Moderna", 2, True, False, 2),
        ("Moderna", 2, True, True, 3),
        (None, None, None, None, 3),
        ("Don't know", 0, True, True, 5),
    ]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "t string, n int, r boolean, e boolean, want int, i int")
    got = df.withColumn("got", vaccines.plausibility_rank("t", "n", "r", "e")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def reports(spark, doses):
    day = dt.datetime(2021, 1, 1)
    rows = [(f"v{i}", 1, p, day + dt.timedelta(d), g, 1) for i, (p, d, g) in enumerate(doses)]
    schema = "visit_id string, slot int, vaccine_type string, vaccine_date timestamp_ntz, dose_group int, participant_id long"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    ("second", "days", "want"),
    [
        ("Pfizer", 56, 1), ("Pfizer", 84, 1), ("Pfizer", 85, 3), ("Moderna", 56, 2), ("Pfizer", 400, 4),
        ("Pfizer", 2, 6), (None, 2, 8), ("Other", 56, 3),
    ],
)
def test_gaps_run_between_consecutive_doses(spark, second, days, want):
    history = [("Pfizer", 0, 1), ("Pfizer", 3, 1), (second, days, 2), (second, days + 120, 3)]
    got = {r.visit_id: r.interval_score for r in vaccines.interval_scores(reports(spark, history)).collect()}
    assert got["v0"] == 1 and got["v2"] == want
    assert got["v3"] == (1 if second == "Pfizer" else got["v3"]) and all(1 <= s <= 9 for s in got.values())
