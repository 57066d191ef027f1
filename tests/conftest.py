import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="panelkit-ckpt-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("panelkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(checkpoint)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def tables(spark, sf001, tmp_path):
    """Write tables made of given cells over one real row each, so that every column exists."""

    def write(**rows):
        for name, changes in rows.items():
            whole = spark.read.parquet(f"{sf001}/{name}.parquet")
            none = {f.name: F.lit(None).cast(f.dataType) for f in whole.schema}
            frames = [
                whole.limit(1).select(
                    *[(F.lit(row[c]).cast(whole.schema[c].dataType) if c in row else none[c]).alias(c) for c in whole.columns]
                )
                for row in changes
            ]
            out = frames[0]
            for f in frames[1:]:
                out = out.union(f)
            out.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
