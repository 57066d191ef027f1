"""Ingestion jobs: delivered responses, the participant register, lab files and submissions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import dates as D
from panelkit.functions.recode import group_by_lists, recode_trimmed_ci
from panelkit.operators import joins, reshape
from panelkit.plans.labs import earliest_delivery
from panelkit.plans.tables import table
from panelkit.sources import labfiles, submissions


def ingest_survey_responses(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per visit: earliest delivery of each row, cell patches applied, file date added."""
    v = earliest_delivery(table(spark, root, "visits"))
    patches = table(spark, root, "cell_patches")
    return joins.apply_cell_patches(v, patches, id_column="visit_id", dataset_name="survey_responses")


PARTICIPANT_STATUSES = ("Active", "Withdrawn", "Completed")
SEX_LABELS = {"male": "Male", "female": "Female", "f": "Female"}

# Ethnic groups of the register's ethnicity answers.
ETHNICITY_GROUPS = {
    "White": ("White British", "White Irish", "Any other white background"),
    "Asian": ("Indian", "Pakistani", "Bangladeshi", "Chinese"),
    "Black": ("African", "Caribbean"),
    "Other": ("Arab", "Any other ethnic group"),
}
MIXED_PREFIX = "Mixed"


def normalise_sex(c) -> F.Column:
    """Trimmed, case-insensitive: male -> Male, female or f -> Female, else NULL."""
    key = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    out = None
    for k, v in SEX_LABELS.items():
        out = F.when(key == k, v) if out is None else out.when(key == k, v)
    return out


def ethnicity_group(c) -> F.Column:
    groups = {k: v for k, v in ETHNICITY_GROUPS.items() if k != "Other"}
    base = group_by_lists(c, groups, starts_with={"Mixed": MIXED_PREFIX})
    return base.when(F.col(c).isin(*ETHNICITY_GROUPS["Other"]), "Other")


REGISTER_COLUMNS = (
    "participant_id", "household_id", "participant_status", "cohort", "sex", "ethnicity", "ethnicity_group",
    "ethnicity_white", "date_of_birth", "enrolment_datetime", "withdrawal_datetime",
)


def ingest_participant_register(spark: SparkSession, root: str) -> DataFrame:
    """The register with patches applied, statuses and sex normalised, and ethnic groups derived."""
    p = table(spark, root, "participants")
    p = joins.apply_cell_patches(
        p, table(spark, root, "cell_patches"), id_column="participant_id", dataset_name="participant_register"
    )
    p = p.withColumns(
        {
            "participant_status": recode_trimmed_ci("participant_status", PARTICIPANT_STATUSES),
            "sex": normalise_sex("sex"),
            "ethnicity_group": ethnicity_group("ethnicity"),
        }
    )
    p = p.withColumn(
        "ethnicity_white",
        F.when(F.col("ethnicity_group") == "White", "White").when(F.col("ethnicity_group").isNotNull(), "Non-White"),
    )
    return p.select(*REGISTER_COLUMNS)


QUARANTINE_COLUMNS = (
    "visit_id", "participant_id", "visit_status", "work_status", "think_had_covid", "vaccine_doses",
    "swab_sample_barcode",
)


def split_quarantined(visits: DataFrame, quarantined_ids: DataFrame, id_column: str = "visit_id"):
    """(kept, quarantined): rows whose id is listed move to the side table."""
    ids = quarantined_ids.select(id_column).distinct()
    return visits.join(ids, id_column, "left_anti"), visits.join(ids, id_column, "left_semi")


def quarantine_records(visits: DataFrame, quarantined_ids: DataFrame, patches: DataFrame) -> DataFrame:
    """Remaining visits, patched, after the listed ids moved to a side table."""
    kept, _ = split_quarantined(visits.select(*QUARANTINE_COLUMNS), quarantined_ids)
    return joins.apply_cell_patches(kept, patches, id_column="visit_id", dataset_name="survey_responses")


def test_account_visit_ids(spark: SparkSession, root: str, participant_ids: Sequence[int]) -> DataFrame:
    """Every visit id of the given participants (for example test accounts)."""
    v = table(spark, root, "visits")
    return v.where(F.col("participant_id").isin(list(participant_ids))).select("visit_id").distinct()


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Arriving response files with their file date, as seen from the delivered rows."""
    v = table(spark, root, "visits")
    return v.select("source_file").distinct().withColumn("file_date", D.file_date("source_file"))


def select_new_files(
    listing: DataFrame,
    *,
    start_date: str | None,
    end_date: str | None,
    prior_ledger: DataFrame | None,
) -> DataFrame:
    """Files with a dated name inside an inclusive range that the ledger does not hold."""
    sel = listing.where(F.col("file_date").isNotNull())
    if start_date:
        sel = sel.where(F.col("file_date") >= F.lit(start_date).cast("timestamp_ntz"))
    if end_date:
        sel = sel.where(F.col("file_date") <= F.lit(end_date).cast("timestamp_ntz"))
    if prior_ledger is not None:
        sel = sel.join(prior_ledger.select("source_file"), "source_file", "left_anti")
    return sel


def incremental_file_load(
    spark: SparkSession,
    root: str,
    *,
    start_date: str = "2021-01-01",
    end_date: str = "2021-12-31",
    prior_ledger: DataFrame | None = None,
    dataset_name: str = "survey_responses",
) -> DataFrame:
    """Ledger rows for response files in the date range that earlier runs have not loaded."""
    selected = select_new_files(
        file_listing(spark, root), start_date=start_date, end_date=end_date, prior_ledger=prior_ledger
    )
    counts = table(spark, root, "visits").groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    return selected.join(counts, "source_file").select(
        "source_file", "file_date", F.lit(dataset_name).alias("dataset_name"), "row_count"
    )


def reconcile_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of the processed table versus the landing listing: processed, unprocessed, missing."""
    v = table(spark, root, "visits")
    listing = (
        v.where(~F.col("source_file").contains("_resend"))
        .groupBy("source_file")
        .agg(F.max(F.col("questionnaire_version").between(0, 3)).alias("__live"))
        .where(F.col("__live"))
        .select("source_file", F.lit(True).alias("__listed"))
    )
    payload = [c for c in v.columns if c != "source_file"]
    processed = (
        v.groupBy(*payload).agg(F.min("source_file").alias("source_file"))
        .select("source_file").distinct().withColumn("__done", F.lit(True))
    )
    both = listing.join(processed, "source_file", "full_outer")
    status = (
        F.when(F.col("__listed") & F.col("__done"), "processed").when(F.col("__listed"), "unprocessed").otherwise("missing")
    )
    return both.select("source_file", status.alias("status"))


RUN_TABLES = {
    "visits": "visit_id",
    "swab_results": "swab_sample_barcode",
    "blood_results": "blood_sample_barcode",
    "submissions": "submission_id",
}


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source file of each loaded table, table totals, and repeated keys."""
    parts = []
    for name, key in RUN_TABLES.items():
        t = table(spark, root, name)
        per_file = t.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        per_key = t.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        totals = per_key.agg(
            F.sum("__n").cast("long").alias("rows"), F.count_if(F.col("__n") > 1).alias("duplicated_ids")
        )
        parts.append(
            per_file.select(
                F.lit(name).alias("table_name"), "source_file", "rows", F.lit(None).cast("long").alias("duplicated_ids")
            )
        )
        parts.append(
            totals.select(
                F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("source_file"), "rows",
                "duplicated_ids",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def audit_lab_files(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each lab file by exact header and consistent field counts."""
    return labfiles.audit_files(table(spark, root, "lab_file_lines"), labfiles.LAB_FILE_HEADER)


def read_drifting_lab_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse lab files whose header drifts, mapping header names to canonical ones."""
    rows, _ = labfiles.read_drifting(table(spark, root, "lab_file_lines"))
    return rows


def flatten_digital_submissions(spark: SparkSession, root: str) -> DataFrame:
    """JSON submissions as wide rows, skipping feedback, flushed and unparseable records."""
    rows, _ = submissions.flatten(table(spark, root, "submissions"), submissions.ANSWER_COLUMNS)
    return rows


# Columns each questionnaire version did not ask.
DIGITAL_ONLY = (
    "window_id", "window_start", "window_end", "form_start_datetime", "survey_completed_datetime", "survey_flushed",
    "swab_barcode_correct", "swab_barcode_entered",
)
LACKING_BY_VERSION = {
    0: DIGITAL_ONLY + ("symptoms_selected",),
    1: DIGITAL_ONLY + ("symptoms_selected",),
    2: DIGITAL_ONLY + ("symptoms_selected",),
    3: ("symptoms_selected",),
    4: (),
}


def per_version_tables(visits: DataFrame) -> list[DataFrame]:
    """The delivered rows split by questionnaire version, each with only the columns it asked.

    Rows of no known version form the last table and keep all columns.
    """
    version = F.col("questionnaire_version")
    known = F.coalesce(version.isin(*LACKING_BY_VERSION), F.lit(False))
    return [*(visits.where(version == n).drop(*lacking) for n, lacking in LACKING_BY_VERSION.items()), visits.where(~known)]


def union_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per-version response tables unioned by name; columns a version lacks become typed NULLs."""
    v = table(spark, root, "visits")
    return reshape.union_evolving(per_version_tables(v), v.columns)
