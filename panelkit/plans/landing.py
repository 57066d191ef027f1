"""Loading the files of a landing folder: which ones are due, whether they are sound, and what a run did with each.

A landing table holds one row per delivered file with its whole content. Layouts name, for each dataset, the folder that its
files lie in, their separator and exact header. The ledger has one entry per file and run that dealt with it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.tables import table
from panelkit.sources import sinks
from panelkit.sources.storage import materialize

#: The end of a file's name before its extension: a date, and the time of day if given.
FILE_TIME = (
    r"_(\d{4})(-?)(\d{2})\2(\d{2})(?:[_T]([01]\d|2[0-3])([0-5]\d)([0-5]\d))?(?:\.[^./]*)?$"
)
DUE_FROM, DUE_TO = "2021-01-01", "2022-12-31"

EMPTY, WRONG_HEADER, WRONG_COUNT = "empty file", "wrong header", "wrong field count"
LEDGER_COLUMNS = ("run_id", "dataset_name", "file_path", "row_count", "error", "currently_processed")


def file_datetime(path: str) -> Column:
    """The date and time at the end of a file's name, midnight without a time; NULL without a real date there."""
    year, month, day, hour, minute, second = (
        F.coalesce(F.regexp_extract(path, FILE_TIME, group).try_cast("int"), F.lit(0)) for group in (1, 3, 4, 5, 6, 7)
    )
    return F.when(F.col(path).rlike(FILE_TIME), F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def with_dataset(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """(file_path, and the layout's columns) of each file in a dataset's folder.

    A path is joined by its beginnings, so the cost does not grow with the number of datasets. Where folders lie in
    each other, the innermost counts.
    """
    lengths = F.sequence(F.lit(1), F.length("file_path"))
    starts = F.explode(F.transform(lengths, lambda n: F.substring(F.col("file_path"), F.lit(1), n)))
    paths = files.select("file_path").where(F.length("file_path") > 0).distinct()
    found = paths.select("file_path", starts.alias("folder")).join(layouts, "folder")
    best = F.max(F.struct(F.length("folder").alias("depth"), *layouts.columns)).alias("layout")
    return found.groupBy("file_path").agg(best).select("file_path", *(f"layout.{c}" for c in layouts.columns))


def choose_files(files: DataFrame, layouts: DataFrame, ledger: DataFrame, due_from: str, due_to: str) -> DataFrame:
    """Files to load: in the range of dates, never rejected, the latest where that suffices, and not yet processed.

    The latest file of a dataset is found before processed ones are left out, so an older file never replaces it.
    """
    dated = with_dataset(files, layouts).withColumn("file_datetime", file_datetime("file_path"))
    dated = dated.where(F.to_date("file_datetime").between(F.lit(due_from).cast("date"), F.lit(due_to).cast("date")))
    sound = dated.join(ledger.where(F.col("error").isNotNull()).select("file_path"), "file_path", "left_anti")
    latest = sound.where("latest_only").groupBy("dataset_name").agg(F.max(F.struct("file_datetime", "file_path")).alias("last"))
    chosen = sound.join(F.broadcast(latest.select("last.file_path", F.lit(True).alias("is_last"))), "file_path", "left")
    chosen = chosen.where(~F.coalesce("latest_only", F.lit(False)) | F.col("is_last"))
    done = ledger.where("currently_processed").select("file_path")
    return chosen.join(done, "file_path", "left_anti").select("dataset_name", "file_path", "file_datetime")


def select_new_files(spark: SparkSession, root: str, *, due_from: str = DUE_FROM, due_to: str = DUE_TO) -> DataFrame:
    """The delivered files that a run should load now."""
    files, layouts, ledger = (table(spark, root, n) for n in ("landing_files", "file_layouts", "prior_ledger"))
    return choose_files(files, layouts, ledger, due_from, due_to)


def _lines(content: str) -> Column:
    """Lines that hold more than white space, without their ends."""
    return F.filter(F.split(content, "\r?\n", -1), lambda line: line.rlike(r"\S"))


def _fields(line: Column, separator: str) -> Column:
    """Number of fields; separators between double quotes do not count."""
    bare = F.regexp_replace(line, '"[^"]*+"', "")
    return F.length(bare) - F.length(F.replace(bare, F.col(separator), F.lit(""))) + 1


def pending_files(files: DataFrame, layouts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files of a known dataset that the ledger has neither as rejected nor as processed, with layout and content."""
    settled = ledger.where(F.col("error").isNotNull() | F.col("currently_processed")).select("file_path")
    due = with_dataset(files, layouts).join(settled, "file_path", "left_anti")
    return files.select("file_path", "content").join(due, "file_path")


def audit(pending: DataFrame, ledger: DataFrame) -> DataFrame:
    """One ledger entry for each file of ``pending``: its number of rows, or why it is rejected."""
    lines = pending.select("dataset_name", "file_path", "header", "separator", _lines("content").alias("lines"))
    uneven = F.exists("lines", lambda line: _fields(line, "separator") != _fields(F.col("header"), "separator"))
    error = (
        F.when(F.size("lines") == 0, EMPTY).when(F.get("lines", F.lit(0)) != F.col("header"), WRONG_HEADER).when(uneven, WRONG_COUNT)
    )
    checked = lines.select("dataset_name", "file_path", error.alias("error"), (F.size("lines") - 1).alias("rows"))
    # A path delivered twice gives one entry, for the content that can be loaded if there is one.
    first = F.min(F.struct("error", "rows")).alias("first")
    checked = checked.groupBy("dataset_name", "file_path").agg(first)
    sound = F.col("first.error").isNull()
    run_id = ledger.agg(F.coalesce(F.max("run_id"), F.lit(0)).cast("bigint") + 1).scalar()
    return checked.select(
        run_id.alias("run_id"),
        "dataset_name",
        "file_path",
        F.when(sound, F.col("first.rows")).cast("bigint").alias("row_count"),
        F.col("first.error").alias("error"),
        F.when(sound, F.lit(True)).alias("currently_processed"),
    )


def ingestion_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger entries of a run over everything that is due in the landing folder."""
    files, layouts, ledger = (table(spark, root, n) for n in ("landing_files", "file_layouts", "prior_ledger"))
    return audit(pending_files(files, layouts, ledger), ledger)


def file_rows(accepted: DataFrame, header: str, separator: str) -> DataFrame:
    """The rows of files with one header, as text columns of its names, with ``source_file`` and ``line_no``."""
    names = header.split(separator)
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    line = F.posexplode(_lines("content")).alias("line_no", "line")
    rows = accepted.select(F.col("file_path").alias("source_file"), line).where("line_no > 0")
    cells = F.from_csv("line", F.lit(schema), {"sep": separator, "escape": '"'}).alias("cells")
    return rows.select("source_file", "line_no", cells).select("source_file", "line_no", "cells.*")


def load_landing_files(spark: SparkSession, files: DataFrame, layouts: DataFrame, prior: DataFrame, out: str) -> DataFrame:
    """Load what is due into ``{out}/{dataset_name}`` and extend the ledger ``{out}/ledger``; returns the new entries.

    ``prior`` has entries from before that ledger began. A file's rows replace those that an earlier run loaded from it.
    Entries are written last: a run that stopped in between loads the same files over its own rows when started again.
    A file marked for reprocessing gets an entry as processed, and so is loaded once.
    """
    path, columns = os.path.join(out, "ledger"), list(LEDGER_COLUMNS)
    ledger = prior.select(columns)
    if sinks.exists(spark, path):
        ledger = ledger.union(spark.read.parquet(path).select(columns))
    pending = pending_files(files, layouts, ledger)
    entries = materialize(audit(pending, ledger))
    accepted = pending.join(entries.where("currently_processed").select("file_path"), "file_path", "left_semi")
    for layout in layouts.collect():  # one short row for each dataset
        mine = accepted.where(F.col("dataset_name") == layout.dataset_name)
        rows = file_rows(mine, layout.header, layout.separator)
        target = os.path.join(out, layout.dataset_name)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(target)
    entries.withColumn("logged_datetime", F.localtimestamp()).write.mode("append").parquet(path)
    return entries
