"""Small expression and reshaping helpers on rows built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from panelkit.functions import dates as D
from panelkit.operators import filters, reshape


def test_assemble_timestamp_twelve_hour_clock(spark):
    df = spark.createDataFrame([("2021-01-01", "AM", 12), ("2021-01-01", "PM", 12), ("2021-01-01", "PM", 3)],
                               "d string, ap string, h int")
    got = [r[0] for r in df.select(D.assemble_timestamp("d", "ap", "h")).collect()]
    assert got == [dt.datetime(2021, 1, 1, 0), dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 1, 15)]


def test_keep_one_per_group(spark):
    df = spark.createDataFrame([("a", 1, True), ("a", 2, False), ("b", 3, False), ("b", 4, False)], "g string, o int, ok boolean")
    out = filters.filter_keep_one(df, F.col("ok"), ["g"], [F.col("o")])
    assert sorted((r.g, r.o) for r in out.collect()) == [("a", 1), ("b", 3)]


def test_collapse_multivalue_and_indicators(spark):
    df = spark.createDataFrame([("A;B",), ("C;D",), ("A",)], "v string")
    got = [r[0] for r in df.select(reshape.collapse_multivalue("v", ["A"], "listed", "other")).collect()]
    assert got == ["listed", "other", "A"]
    picked = spark.createDataFrame([("Sore throat; ;-COUGH",), (" sore-throat",), ("",), (None,)], "a string")
    out, names = reshape.array_to_indicators(picked, "a", "sym")
    assert names == ["sym_cough", "sym_sore_throat"]
    assert [(r.sym_cough, r.sym_sore_throat) for r in out.collect()] == [("Yes", "Yes"), ("No", "Yes"), ("No", "No"), (None, None)]


def test_fill_skipped_and_before_date(spark):
    df = spark.createDataFrame(
        [("Yes", None, "x", "2021-01-01"), (None, None, None, "2019-01-01"), ("No", None, None, "2021-01-01")],
        "gate string, a string, b string, d string",
    ).withColumn("d", F.col("d").cast("timestamp_ntz"))
    out = filters.fill_skipped_answers(df, ["a", "b"], "No", gate="gate", gate_values=["No"])
    assert [(r.a, r.b) for r in out.collect()] == [("No", "x"), (None, None), ("No", "No")]
    nulled = filters.null_before_date(df, ["gate"], "d", "2020-01-01")
    assert [r.gate for r in nulled.collect()] == ["Yes", None, "No"]
