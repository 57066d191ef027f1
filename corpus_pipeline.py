"""From raw documents to token ids: filter, clean, de-duplicate, decontaminate, encode."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import decontamination, lines, near_duplicates, pieces, toxicity
from panelkit.llm.corpus import documents
from panelkit.sources.storage import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled toxic."""
    return toxicity.drop_toxic(docs, toxicity.learn(spark, sf_dir, docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of documents that their source repeats; every document stays."""
    cleaned = lines.drop_boilerplate(docs, F.col("source")).drop("n_dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the remaining documents into token ids: doc_id, ids and exact."""
    return pieces.encode(docs, pieces.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages.

    What a stage returns is written to the cluster's shared folder and read again by the next, so that no stage is
    computed twice and a lost executor costs one stage at most.
    """
    docs, folder = documents(spark, sf_dir), f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
