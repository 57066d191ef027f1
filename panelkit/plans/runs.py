"""Job runs that write their results: tables, side tables, ledgers and memos.

Each run takes the destination folder as an argument, writes with Spark and
can be repeated: tables are overwritten and ledger rows carry the run id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import joins, rules
from panelkit.operators import validate as V
from panelkit.plans import cleaning, demographics, ingest, occupation, reports, timeline, validation
from panelkit.plans.tables import table
from panelkit.sources import labfiles, sinks, submissions
from panelkit.sources.storage import materialize


def run_survey_ingest(spark: SparkSession, root: str, out: str, *, run_id: str | None = None) -> None:
    """Write the unedited delivered rows, the typed response table and one ledger row per source file."""
    run_id = run_id or sinks.default_run_id()
    raw = table(spark, root, "visits")
    sinks.write_table(raw, os.path.join(out, "responses_raw"))
    sinks.write_table(ingest.ingest_survey_responses(spark, root), os.path.join(out, "responses"))
    sinks.append_ledger(sinks.ledger_entries(raw, run_id=run_id, dataset_name="survey_responses"),
                        os.path.join(out, "ledger"))


def run_quarantine(
    spark: SparkSession, root: str, out: str, participant_ids, *, dataset_name: str = "survey_responses"
) -> None:
    """Move the listed participants' visits to a side table and write the patched remainder."""
    v = table(spark, root, "visits").drop("source_file").dropDuplicates()
    ids = ingest.test_account_visit_ids(spark, root, participant_ids)
    kept, moved = ingest.split_quarantined(v, ids)
    sinks.write_table(moved, os.path.join(out, "quarantined"))
    patched = joins.apply_cell_patches(kept, table(spark, root, "cell_patches"), id_column="visit_id",
                                       dataset_name=dataset_name)
    sinks.write_table(patched, os.path.join(out, "responses"))


def _write_outcomes(judged: DataFrame, valid: str, out: str) -> None:
    """Write ``{out}/outcome=valid``, ``outcome=invalid`` and ``outcome=failure`` (a row for each error) in one pass."""
    V.outcomes(judged, F.col(valid)).write.mode("overwrite").partitionBy("outcome").parquet(out)


def run_validation(spark: SparkSession, root: str, out: str) -> None:
    """Write valid rows, invalid rows and one row per failure of the delivered responses."""
    rows = validation.validate_rows(table(spark, root, "visits").dropDuplicates(["visit_id", "source_file"]))
    _write_outcomes(rows, "valid", out)


def run_swab_validation(spark: SparkSession, root: str, out: str) -> None:
    """Write valid swab results with their warnings, invalid ones, and one row per failure."""
    _write_outcomes(validation.split_valid(spark, root), "valid_any", out)


def run_column_checks(spark: SparkSession, root: str, rules_path: str, out: str) -> None:
    """Write the cells that break a rule of the table at ``rules_path``, which is made with the usual rules if missing."""
    if not sinks.exists(spark, rules_path):
        spark.createDataFrame(validation.CELL_RULES, rules.RULES).write.parquet(rules_path)
    sinks.write_table(validation.column_checks(spark, root, spark.read.parquet(rules_path)), out)


def run_symptom_indicators(spark: SparkSession, root: str, out: str) -> None:
    """Write the wide table of symptom indicators, whose columns are found from the data."""
    sinks.write_table(cleaning.symptom_indicators(table(spark, root, "visits"))[0], out)


def run_lab_file_audit(spark: SparkSession, root: str, ledger: str, *, run_id: str | None = None) -> DataFrame:
    """Audit lab files and record each rejected file with its reason in the ledger."""
    audit = ingest.audit_lab_files(spark, root)
    sinks.append_ledger(
        sinks.rejection_entries(labfiles.rejection_reasons(audit), run_id=run_id or sinks.default_run_id(),
                                dataset_name="swab_lab_files"),
        ledger,
    )
    return audit


def run_reuse_imputations(df: DataFrame, memo: DataFrame, id_column: str, column: str, memo_path: str) -> DataFrame:
    """Reapply remembered imputations and write the updated memo."""
    out = demographics.reuse_imputations(df, memo, id_column, column)
    sinks.write_table(demographics.updated_memo(out, id_column, column), memo_path)
    return out


def run_memoised_job_coding(spark: SparkSession, root: str, lookup_path: str) -> DataFrame:
    """Classify only job texts not yet coded, here or in the stored lookup, and append them with their labels."""
    new = occupation.memoised_job_coding(spark, root)
    if sinks.exists(spark, lookup_path):
        known = materialize(spark.read.parquet(lookup_path).select(F.col("job_title").alias("t"), F.col("job_role").alias("r")))
        same = F.col("job_title").eqNullSafe(F.col("t")) & F.col("job_role").eqNullSafe(F.col("r"))
        new = new.join(known, same, "left_anti")
    coded = new.select(
        "job_title", "job_role",
        F.array_join(occupation.classify.labels_by_priority(occupation.job_text("job_title", "job_role"),
                                                            occupation.PRIORITY_RULES), ";").alias("labels"),
    )
    sinks.write_table(coded, lookup_path, mode="append")
    return coded


def run_incremental_load(
    spark: SparkSession, root: str, out: str, *, start_date: str, end_date: str, run_id: str | None = None
) -> DataFrame:
    """Append the rows of new files in a date range and extend the ledger.

    Rows are written partitioned by source file with dynamic partition
    overwrite before the ledger rows, so a run stopped in between and
    restarted rewrites the same partitions instead of loading a file twice.
    """
    ledger_path = os.path.join(out, "ledger")
    prior = sinks.loaded_files(sinks.read_ledger(spark, ledger_path), "survey_responses")
    entries = ingest.incremental_file_load(spark, root, start_date=start_date, end_date=end_date, prior_ledger=prior)
    files = entries.select("source_file")
    rows = table(spark, root, "visits").join(files, "source_file", "left_semi")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(
        os.path.join(out, "responses")
    )
    ledger_rows = entries.select(
        F.lit(run_id or sinks.default_run_id()).alias("run_id"), "dataset_name", "source_file", "file_date",
        "row_count", F.lit(None).cast("string").alias("error"), F.lit(False).alias("reprocess"),
    )
    sinks.append_ledger(ledger_rows, ledger_path)
    return entries


def run_lab_result_ingest(spark: SparkSession, root: str, out: str, *, run_id: str | None = None) -> None:
    """Write the swab and blood result tables and one ledger row per source file of each."""
    from panelkit.plans import labs

    run_id = run_id or sinks.default_run_id()
    ledger = os.path.join(out, "ledger")
    for name, job, raw in (
        ("swab_results", labs.ingest_swab_results, "swab_results"),
        ("blood_results", labs.ingest_blood_results, "blood_results"),
    ):
        sinks.write_table(job(spark, root), os.path.join(out, name))
        sinks.append_ledger(sinks.ledger_entries(table(spark, root, raw), run_id=run_id, dataset_name=name), ledger)


def run_register_ingest(spark: SparkSession, root: str, out: str, *, run_id: str | None = None) -> None:
    """Write the cleaned participant register and log its row count for the run."""
    reg = ingest.ingest_participant_register(spark, root)
    sinks.write_table(reg, os.path.join(out, "participant_register"))
    log = reg.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(run_id or sinks.default_run_id()).alias("run_id"),
        F.lit("participant_register").alias("dataset_name"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("timestamp_ntz").alias("file_date"),
        F.col("row_count").cast("long"),
        F.lit(None).cast("string").alias("error"),
        F.lit(False).alias("reprocess"),
    )
    sinks.append_ledger(log, os.path.join(out, "ledger"))


def run_submissions(spark: SparkSession, root: str, out: str) -> None:
    """Write the flattened submissions, and those whose payload does not parse."""
    rows, unparsed = submissions.flatten(table(spark, root, "submissions"), submissions.ANSWER_COLUMNS)
    sinks.write_table(rows, os.path.join(out, "submissions"))
    sinks.write_table(unparsed, os.path.join(out, "quarantined_submissions"))


def run_drifting_lab_files(spark: SparkSession, root: str, out: str) -> None:
    """Write the rows of lab files with drifting headers, and each rejected file with its reason."""
    rows, rejected = labfiles.read_drifting(table(spark, root, "lab_file_lines"))
    sinks.write_table(rows, os.path.join(out, "lab_rows"))
    sinks.write_table(rejected, os.path.join(out, "rejected_files"))


def run_visit_timeline(spark: SparkSession, root: str, out: str) -> None:
    """Write each visit's place on its participant's timeline."""
    sinks.write_table(timeline.visit_timeline(spark, root), out)


def run_review_sample(spark: SparkSession, root: str, out: str, *, rows_per_file: int = 500) -> None:
    """Write the visits to review as files that a person can work through."""
    sinks.write_sample_files(reports.review_sample(spark, root), out, rows_per_file=rows_per_file)
