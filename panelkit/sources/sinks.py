"""Writing results: tables, ledgers of loaded and rejected files, delimited exports and manifests.

Every writer takes its destination as an argument and writes with Spark, so
the work is spread over the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_date", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("reprocess", T.BooleanType()),
    ]
)


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    error_if_columns_differ: bool = True,
) -> None:
    """Overwrite or append a parquet table.

    An append whose columns differ from the stored table raises, or, when
    ``error_if_columns_differ`` is false, merges by name (missing columns
    become NULL) and rewrites the table as the distinct union.
    """
    spark = df.sparkSession
    writer_opts = {"partitionOverwriteMode": "dynamic"} if partition_by else {}
    if mode == "append" and exists(spark, path):
        stored = spark.read.parquet(path)
        if set(stored.columns) != set(df.columns):
            if error_if_columns_differ:
                raise ValueError(f"columns differ from the stored table: {sorted(set(stored.columns) ^ set(df.columns))}")
            merged = stored.unionByName(df, allowMissingColumns=True).distinct()
            tmp = path.rstrip("/") + f"__rewrite_{_dt.datetime.now():%Y%m%d%H%M%S%f}"
            merged.write.mode("overwrite").parquet(tmp)
            spark.read.parquet(tmp).write.mode("overwrite").parquet(path)
            _delete_own(spark, tmp)
            return
    w = df.write.mode(mode).options(**writer_opts)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created moments ago (the rewrite staging copy)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a single file."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def ledger_entries(df: DataFrame, *, run_id: str, dataset_name: str, file_column: str = "source_file") -> DataFrame:
    """One ledger row per loaded file: run, dataset, file, file date and row count (one aggregation)."""
    from panelkit.functions.dates import file_date

    counts = df.groupBy(F.col(file_column).alias("source_file")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        F.lit(run_id).alias("run_id"),
        F.lit(dataset_name).alias("dataset_name"),
        "source_file",
        file_date("source_file").alias("file_date"),
        F.col("row_count").cast("long"),
        F.lit(None).cast("string").alias("error"),
        F.lit(False).alias("reprocess"),
    )


def rejection_entries(rejected: DataFrame, *, run_id: str, dataset_name: str) -> DataFrame:
    """Ledger rows for rejected files, from (file_path, reason)."""
    from panelkit.functions.dates import file_date

    return rejected.select(
        F.lit(run_id).alias("run_id"),
        F.lit(dataset_name).alias("dataset_name"),
        F.col("file_path").alias("source_file"),
        file_date("file_path").alias("file_date"),
        F.lit(None).cast("long").alias("row_count"),
        F.col("reason").alias("error"),
        F.lit(False).alias("reprocess"),
    )


def append_ledger(entries: DataFrame, ledger_path: str) -> None:
    write_table(entries.select(*[f.name for f in LEDGER_SCHEMA.fields]), ledger_path, mode="append")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    if exists(spark, ledger_path):
        return spark.read.parquet(ledger_path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def loaded_files(ledger: DataFrame, dataset_name: str) -> DataFrame:
    """Files of a dataset whose latest entry is a load without error, not a mark for reprocessing.

    Within a run, a mark counts as older than a load, so loading a marked file again clears the mark.
    """
    mine = ledger.where((F.col("dataset_name") == dataset_name) & F.col("error").isNull())
    last = F.max_by("reprocess", F.struct("run_id", ~F.col("reprocess")))
    return mine.groupBy("source_file").agg(last.alias("marked")).where(~F.col("marked")).select("source_file")


def write_sample_files(sample: DataFrame, folder: str, *, rows_per_file: int = 500) -> None:
    """Split a review sample into files of at most ``rows_per_file`` rows."""
    sample.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).option("header", True).csv(folder)


def default_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")



def read_snapshot(spark: SparkSession, path: str, snapshot_column: str | None = None) -> DataFrame:
    """A table, or only its latest snapshot when it is partitioned by ``snapshot_column``.

    The latest value is a scalar subquery, so partition pruning applies to the scan.
    """
    df = spark.read.parquet(path)
    if snapshot_column is None:
        return df
    latest = df.select(F.max(snapshot_column)).scalar()
    return df.where(F.col(snapshot_column) == latest)
