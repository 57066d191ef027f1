"""Continuous ingestion of PCR results.

Files are read as a stream.  Each micro-batch is collapsed to one row per
result (normalised barcode plus every result column) with the smallest
source file and the number of copies, and written under its batch id to a
partial table.  Re-running a batch after a failure overwrites only that
batch's partition, so with the checkpoint a restarted stream neither loses
nor repeats a row.  The result table combines the partials (minimum file,
summed copies), so it does not depend on how input was split into batches,
and no watermark drops late rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.sinks import is_file
from panelkit.sources.storage import checkpoint_dir

RESULT_KEY = (
    "swab_sample_barcode", "result", "pcr_datetime", "lab_id", "ct_orf1ab", "ct_n_gene", "ct_s_gene", "ct_ms2",
    "void_reason", "received_datetime",
)


def _collapse(df: DataFrame) -> DataFrame:
    keyed = df.withColumn("swab_sample_barcode", F.upper(F.trim("swab_sample_barcode")))
    return keyed.groupBy(*RESULT_KEY).agg(
        F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies")
    )


def run_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    *,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file now available under ``source`` and stop (restartable).

    ``source`` is a landing folder (searched recursively) or a single file.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    stream = reader.parquet(source)
    partials = os.path.join(state_dir, "partials")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            _collapse(batch)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partials)
        )

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def result_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per distinct result with its smallest source file and number of copies."""
    partials = spark.read.parquet(os.path.join(state_dir, "partials"))
    return partials.groupBy(*RESULT_KEY).agg(
        F.min("source_file").alias("source_file"), F.sum("copies").cast("long").alias("copies")
    )


def stream_swab_results(spark: SparkSession, root: str) -> DataFrame:
    """Stream the delivered PCR results into a fresh state folder and return the result table."""
    state = os.path.join(checkpoint_dir(spark), f"stream_swab_results-{uuid.uuid4().hex}")
    run_stream(spark, f"{root.rstrip('/')}/swab_results.parquet", state)
    return result_table(spark, state)
