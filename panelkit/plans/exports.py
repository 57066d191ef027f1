"""Exporting responses as delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.tables import visits_once
from panelkit.sources import text_files

#: Columns of an export by name; the last one is asked from version 3 on.
EXPORTED = {
    "visit_id": "visit_id",
    "participant_id": "participant_id",
    "visit_date": "visit_datetime",
    "work_status": "work_status",
    "description_of_main_job_in_own_words": "work_main_job_title",
    "window_id": "window_id",
}
WINDOWS_FROM = 3


def response_records(visits: DataFrame) -> DataFrame:
    """Each visit as a record of the file of its questionnaire version and month."""
    columns = [F.date_format("visit_datetime", "yyyy-MM-dd") if name == "visit_date" else c for name, c in EXPORTED.items()]
    names, late = list(EXPORTED), F.col("questionnaire_version") >= WINDOWS_FROM
    month = F.coalesce(F.date_format("visit_datetime", "yyyyMM"), F.lit("undated"))
    return visits.select(
        F.concat(F.lit("v"), F.col("questionnaire_version")).alias("folder"),
        F.concat(F.lit("responses_"), month, F.lit(".txt")).alias("file_name"),
        F.when(late, "|".join(names)).otherwise("|".join(names[:-1])).alias("header"),
        F.when(late, text_files.record(columns)).otherwise(text_files.record(columns[:-1])).alias("record"),
    )


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Size, digest and header of each response file that an export writes."""
    return text_files.manifest(response_records(visits_once(spark, root)), list(EXPORTED))


def write_response_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the response files and their manifest to ``out``."""
    return text_files.write(response_records(visits_once(spark, root)), out, list(EXPORTED))
