"""Loading a landing folder; all files below are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkit.plans import landing
from panelkit.plans.tables import table

LAYOUTS = [("samples", "/in/s/", ",", "id,note", False), ("register", "/in/r/", "|", "id|name", True)]
LEDGER = "run_id bigint, dataset_name string, file_path string, row_count bigint, error string, currently_processed boolean"


@pytest.fixture(scope="module")
def make(spark):
    def build(files, ledger=()):
        layouts = "dataset_name string, folder string, separator string, header string, latest_only boolean"
        return (
            spark.createDataFrame(files, "file_path string, content string"),
            spark.createDataFrame(LAYOUTS, layouts),
            spark.createDataFrame(list(ledger), LEDGER),
        )

    return build


def test_file_times_come_from_the_end_of_the_name(spark):
    names = {
        "/a/x_20210203.csv": "2021-02-03 00:00:00",
        "/a/x_2021-02-03_040506.csv": "2021-02-03 04:05:06",
        "/a/x_20210203T235959": "2021-02-03 23:59:59",
        "/a/x_20200101_20210203.txt": "2021-02-03 00:00:00",
        "/a/x_2021-0203.csv": None,
        "/a/x_20210230.csv": None,
        "/a/x_20210203_250000.csv": None,
        "/a/x_20210203_old.csv": None,
        "/a_20210203/x.csv": None,
    }
    rows = spark.createDataFrame([(n,) for n in names], "file_path string").withColumn("at", landing.file_datetime("file_path"))
    assert {r.file_path: str(r.at) if r.at else None for r in rows.collect()} == names


def test_an_older_file_never_replaces_a_processed_latest_one(make):
    names = ["/in/r/a_20210101.txt", "/in/r/b_20210301.txt", "/in/r/c_20210401.txt", "/in/r/d_20240101.txt"]
    names += ["/in/s/a_20210101.csv", "/in/s/b_20210301.csv", "/elsewhere/x_20210101.csv"]
    bad = (1, "register", names[2], None, "stopped", None)
    marked, done = ((1, "x", names[k], 3, None, flag) for k, flag in ((4, False), (5, True)))

    def chosen(*ledger):
        found = landing.choose_files(*make([(n, "") for n in names], ledger), "2021-01-01", "2022-12-31")
        return {r.file_path for r in found.collect()}

    assert chosen(bad, marked, done) == {names[1], names[4]}
    assert chosen(bad, marked, done, (2, "register", names[1], 3, None, True)) == {names[4]}


CONTENTS = {
    "/in/s/good": "id,note\r\n1,plain\r\n \r\n2,\"a, b\"\r\n3,\"say \"\"hi\"\"\"",
    "/in/s/header_only": "id,note\n",
    "/in/s/blank": " \n\t\r\n",
    "/in/s/case": "Id,note\n1,x\n",
    "/in/s/short": "id,note\n1\n",
    "/in/s/long": "id,note\n1,x,y\n",
    "/in/r/other_separator": "id|name\n1|a,b\n",
    "/elsewhere/x": "id,note\n1,x\n",
}


def test_each_file_is_judged_by_its_first_fault(make):
    found = landing.audit(landing.pending_files(*(frames := make(list(CONTENTS.items())))), frames[2]).collect()
    assert {r.file_path: (r.error, r.row_count, r.currently_processed) for r in found} == {
        "/in/s/good": (None, 3, True),
        "/in/s/header_only": (None, 0, True),
        "/in/s/blank": ("empty file", None, None),
        "/in/s/case": ("wrong header", None, None),
        "/in/s/short": ("wrong field count", None, None),
        "/in/s/long": ("wrong field count", None, None),
        "/in/r/other_separator": (None, 1, True),
    }
    assert {r.run_id for r in found} == {1}


def test_runs_load_each_file_once_and_marked_files_once_more(spark, make):
    out = tempfile.mkdtemp(prefix="panelkit-landing-")
    files, layouts, prior = make(list(CONTENTS.items()), [(4, "samples", "/in/s/good", 9, None, False)])
    first = landing.load_landing_files(spark, files, layouts, prior, out)
    assert {r.run_id for r in first.collect()} == {5} and first.count() == 7
    assert landing.load_landing_files(spark, files, layouts, prior, out).count() == 0
    rows = spark.read.parquet(os.path.join(out, "samples")).collect()
    assert sorted((r.source_file, r.id, r.note) for r in rows) == [
        ("/in/s/good", "1", "plain"), ("/in/s/good", "2", "a, b"), ("/in/s/good", "3", 'say "hi"')
    ]
    assert spark.read.parquet(os.path.join(out, "ledger")).count() == 7


def test_a_run_over_the_delivered_files_loads_as_many_rows_as_it_notes(spark, sf001):
    out = tempfile.mkdtemp(prefix="panelkit-landing-")
    frames = [table(spark, sf001, n) for n in ("landing_files", "file_layouts", "prior_ledger")]
    entries = landing.load_landing_files(spark, *frames, out)
    noted = entries.groupBy("dataset_name").agg(F.sum("row_count").alias("n")).where("n > 0").collect()
    assert {r.dataset_name: spark.read.parquet(os.path.join(out, r.dataset_name)).count() for r in noted} == {
        r.dataset_name: r.n for r in noted
    }
