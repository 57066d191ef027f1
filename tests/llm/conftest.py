import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build a documents table from texts, or from (text, lang, source) rows, with ids from 0."""
    schema = StructType(
        [
            StructField("doc_id", LongType()),
            StructField("text", StringType()),
            StructField("lang", StringType()),
            StructField("source", StringType()),
            StructField("n_chars", LongType()),
        ]
    )

    def build(rows):
        full = [(r, None, None) if not isinstance(r, tuple) else r for r in rows]
        return spark.createDataFrame(
            [(i, t, lang, source, len(t or "")) for i, (t, lang, source) in enumerate(full)], schema
        )

    return build
