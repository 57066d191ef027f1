"""Job runs write their tables, side tables, ledgers and memos, and can be repeated."""

import os
import tempfile

from pyspark.sql import functions as F

from panelkit.plans import runs


def _fresh():
    return tempfile.mkdtemp(prefix="panelkit-run-")


def test_incremental_load_restarts_without_duplicates(spark, sf001):
    out = _fresh()
    first = runs.run_incremental_load(spark, sf001, out, start_date="2021-01-01", end_date="2021-06-30")
    second = runs.run_incremental_load(spark, sf001, out, start_date="2021-01-01", end_date="2021-12-31")
    again = runs.run_incremental_load(spark, sf001, out, start_date="2021-01-01", end_date="2021-12-31")
    assert again.count() == 0
    loaded = spark.read.parquet(os.path.join(out, "responses"))
    expected = spark.read.parquet(f"{sf001}/visits.parquet").join(
        first.union(second).select("source_file"), "source_file", "left_semi"
    )
    assert loaded.count() == expected.count()


def test_validation_run_writes_three_tables(spark, sf001):
    out = _fresh()
    runs.run_validation(spark, sf001, out)
    valid, invalid, failures = (spark.read.parquet(out).where(F.col("outcome") == x) for x in ("valid", "invalid", "failure"))
    total = spark.read.parquet(f"{sf001}/visits.parquet").dropDuplicates(["visit_id", "source_file"]).count()
    assert valid.count() + invalid.count() == total
    assert failures.count() == valid.union(invalid).select(F.explode("errors")).count() > 0


def test_quarantine_run_moves_listed_visits(spark, sf001):
    out = _fresh()
    pid = spark.read.parquet(f"{sf001}/participants.parquet").select("participant_id").first()[0]
    runs.run_quarantine(spark, sf001, out, [pid])
    moved = spark.read.parquet(os.path.join(out, "quarantined"))
    kept = spark.read.parquet(os.path.join(out, "responses"))
    assert moved.where(F.col("participant_id") != pid).count() == 0
    assert kept.join(moved.select("visit_id"), "visit_id", "left_semi").count() == 0


def test_lab_and_register_runs_log_their_rows(spark, sf001):
    out = _fresh()
    runs.run_lab_result_ingest(spark, sf001, out, run_id="r")
    runs.run_register_ingest(spark, sf001, out, run_id="r")
    led = spark.read.parquet(os.path.join(out, "ledger"))
    swab_rows = spark.read.parquet(f"{sf001}/swab_results.parquet").count()
    assert led.where("dataset_name = 'swab_results'").agg(F.sum("row_count")).first()[0] == swab_rows
    reg = spark.read.parquet(os.path.join(out, "participant_register")).count()
    assert led.where("dataset_name = 'participant_register'").first()["row_count"] == reg


def test_repeated_runs_leave_the_same_tables(spark, sf001):
    out = _fresh()
    sizes = []
    for _ in range(2):
        runs.run_submissions(spark, sf001, out)
        runs.run_drifting_lab_files(spark, sf001, out)
        runs.run_visit_timeline(spark, sf001, os.path.join(out, "timeline"))
        runs.run_symptom_indicators(spark, sf001, os.path.join(out, "symptoms"))
        sizes.append({name: spark.read.parquet(os.path.join(out, name)).count() for name in sorted(os.listdir(out))})
    assert sizes[0] == sizes[1] and min(sizes[0].values()) > 0
    assert set(sizes[0]) == {"submissions", "quarantined_submissions", "lab_rows", "rejected_files", "timeline", "symptoms"}
    files = {r[0] for r in spark.read.parquet(os.path.join(out, "rejected_files")).select("file_path").collect()}
    read = {r[0] for r in spark.read.parquet(os.path.join(out, "lab_rows")).select("file_path").distinct().collect()}
    assert not files & read
