"""Reading delivered delimited files and tagging rows with their source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.dates import file_date
from panelkit.operators import filters, joins


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str | None = None,
    *,
    sep: str = ",",
    rename: Mapping[str, str] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Read delimited files with a header and trimmed cells, under a schema or as all strings.

    With a schema, cells that do not parse become NULL rather than failing
    the read.  Optionally rename and project.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return filters.project_rename(df, rename, keep=keep)


def tag_source_file(
    df: DataFrame, out: str = "source_file", date_out: str | None = "file_date", *, date_from_path: bool = False
) -> DataFrame:
    """Add the source path without its scheme and host, and the date stamped in its name
    (or anywhere in its path with ``date_from_path``)."""
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    out_df = df.withColumn(out, path)
    if date_out:
        out_df = out_df.withColumn(date_out, file_date(out, whole_path=date_from_path))
    return out_df


def ingest_source(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    rename: Mapping[str, str] | None = None,
    id_column: str,
    dataset_name: str,
    patches: DataFrame | None = None,
    quarantined_ids: DataFrame | None = None,
    casts: Mapping[str, str] | None = None,
    timestamps: Mapping[str, Sequence[str]] | None = None,
    transforms: Sequence[Callable[[DataFrame], DataFrame]] = (),
    date_from_path: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read -> rename -> tag file -> keep a raw copy -> quarantine ids -> patch cells -> parse types -> transform.

    Returns (raw copy, processed table).
    """
    df = tag_source_file(read_delimited(spark, paths, schema, sep=sep, rename=rename), date_from_path=date_from_path)
    raw = df
    if quarantined_ids is not None:
        df = df.join(quarantined_ids.select(id_column).distinct(), id_column, "left_anti")
    if patches is not None:
        df = joins.apply_cell_patches(df, patches, id_column=id_column, dataset_name=dataset_name,
                                      protected=["source_file", "file_date"])
    df = filters.parse_types(df, casts, timestamps)
    for t in transforms:
        df = t(df)
    return raw, df
