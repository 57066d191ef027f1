"""Writers: tables, ledgers, exports, manifests and sample files, into fresh temporary folders."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkit.plans import ingest, reports
from panelkit.sources import sinks


def test_append_with_other_columns_raises_or_merges(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="panelkit-t-"), "t")
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    sinks.write_table(a, path)
    b = spark.createDataFrame([(2, "b", 1.0)], "k int, v string, w double")
    with pytest.raises(ValueError):
        sinks.write_table(b, path, mode="append")
    sinks.write_table(b, path, mode="append", error_if_columns_differ=False)
    got = sorted((r.k, r.v, r.w) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a", None), (2, "b", 1.0)]


def test_ledger_records_loads_and_rejections(spark, sf001):
    ledger = os.path.join(tempfile.mkdtemp(prefix="panelkit-l-"), "ledger")
    v = spark.read.parquet(f"{sf001}/visits.parquet")
    sinks.append_ledger(sinks.ledger_entries(v, run_id="r1", dataset_name="survey_responses"), ledger)
    audit = ingest.audit_lab_files(spark, sf001)
    from panelkit.sources.labfiles import rejection_reasons

    sinks.append_ledger(sinks.rejection_entries(rejection_reasons(audit), run_id="r1", dataset_name="swab_raw"), ledger)
    led = sinks.read_ledger(spark, ledger)
    assert led.where("dataset_name = 'survey_responses'").agg(F.sum("row_count")).first()[0] == v.count()
    assert sinks.loaded_files(led, "survey_responses").count() == v.select("source_file").distinct().count()


def test_incremental_loads_compose_over_adjacent_ranges(spark, sf001):
    first = ingest.incremental_file_load(spark, sf001, start_date="2021-01-01", end_date="2021-06-30")
    second = ingest.incremental_file_load(spark, sf001, start_date="2021-07-01", end_date="2021-12-31", prior_ledger=first)
    whole = ingest.incremental_file_load(spark, sf001)
    assert sorted(map(tuple, first.union(second).collect())) == sorted(map(tuple, whole.collect()))
    again = ingest.incremental_file_load(spark, sf001, prior_ledger=whole)
    assert again.count() == 0


def test_sample_files_hold_at_most_500_rows(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="panelkit-s-"), "sample")
    s = reports.review_sample(spark, sf001, per_stratum=200)
    sinks.write_sample_files(s, folder, rows_per_file=50)
    counts = [sum(1 for _ in open(f)) - 1 for f in glob.glob(os.path.join(folder, "*.csv"))]
    assert max(counts) <= 50 and sum(counts) == s.count()
