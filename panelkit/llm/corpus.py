"""Reading the corpus and running Python functions over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.storage import checkpoint_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The frame written to the cluster's shared folder and read again: computed once, and small where columns repeat."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is kept out of every training set."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def map_rows(
    df: DataFrame, function: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str, out_rows: int = 4096
) -> DataFrame:
    """Run ``function`` over the rows of each partition as tuples; it yields tuples of ``schema``.

    Rows stream through: one Arrow batch of input and ``out_rows`` rows of output are held at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(fields)

        def rows():
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True)

        held: list[tuple] = []
        for row in function(rows()):
            held.append(row)
            if len(held) >= out_rows:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, fields)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made of a batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def keep_texts(docs: DataFrame, wanted: Callable[[str], bool]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is wanted, with all their columns; a null text is judged as an empty one."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([wanted(text.as_py() or "") for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
    )
