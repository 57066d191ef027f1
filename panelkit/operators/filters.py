"""Projections and row filters over response tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import parse_timestamp


def project_rename(df: DataFrame, rename: Mapping[str, str] | None = None, *, keep=None, drop=(), distinct=False):
    """Rename by map (other names unchanged), keep or drop column sets, optionally distinct."""
    out = df.withColumnsRenamed(dict(rename or {}))
    if keep is not None:
        out = out.select(*keep)
    if drop:
        out = out.drop(*drop)
    return out.distinct() if distinct else out


def parse_types(df: DataFrame, casts: Mapping[str, str] | None = None, timestamps: Mapping[str, Sequence[str]] | None = None):
    """Cast listed columns and parse timestamps from a format -> columns map.

    Absent columns are skipped; values that do not parse become NULL.
    """
    cols = set(df.columns)
    edits = {c: F.col(c).try_cast(t) for c, t in (casts or {}).items() if c in cols}
    for fmt, names in (timestamps or {}).items():
        for c in names:
            if c in cols:
                edits[c] = parse_timestamp(F.col(c), fmt)
    return df.withColumns(edits)


def keep_originals(df: DataFrame, columns: Sequence[str], suffix: str = "original") -> DataFrame:
    """Copy columns under ``{column}_{suffix}`` before editing them."""
    return df.withColumns({f"{c}_{suffix}": F.col(c) for c in columns})


def refill_from_originals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Refill nulled values from ``_original``, or from ``_raw`` where there is no original copy."""
    edits = {}
    for c in columns:
        src = f"{c}_original" if f"{c}_original" in df.columns else f"{c}_raw"
        if src in df.columns:
            edits[c] = F.coalesce(F.col(c), F.col(src))
    return df.withColumns(edits)


def compose_key(columns: Sequence[str], sep: str = "-") -> Column:
    """``sep``-joined composite key; NULL parts are skipped."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])


def add_prefix(column: str, prefix: str, sep: str = "") -> Column:
    """Prefixed value; a NULL value yields the bare prefix."""
    return F.concat_ws(sep, F.lit(prefix), F.col(column))


def filter_values(df: DataFrame, keep: Mapping[str, Sequence]) -> DataFrame:
    """Keep rows matching every ``{column: values}`` entry; NULL in a tested column drops the row."""
    for c, values in keep.items():
        df = df.where(F.coalesce(F.col(c).isin(list(values)), F.lit(False)))
    return df


def exclude_files(df: DataFrame, file_column: str, files: Sequence[str]) -> DataFrame:
    return df.where(~F.coalesce(F.col(file_column).isin(list(files)), F.lit(False)))


def exclude_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose column matches a regex or is NULL."""
    return df.where(~F.coalesce(F.col(column).rlike(pattern), F.lit(True)))


def since_date_or_null(df: DataFrame, column: str, min_date: str) -> DataFrame:
    """Keep rows dated on or after a cut-off, and undated rows."""
    return df.where((F.col(column) >= F.lit(min_date).cast("timestamp_ntz")) | F.col(column).isNull())


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which all listed columns are NULL."""
    return df.dropna(how="all", subset=list(columns))


def filter_keep_one(df: DataFrame, keep: Column, group_by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows passing ``keep``; a group with none keeps its first row by ``order``.

    Groups with a passing row are found with a grouped aggregate; the fallback
    row is a grouped minimum of a struct, so no window holds a group.
    """
    d = df.withColumn("__keep", F.coalesce(keep, F.lit(False)))
    any_pass = d.groupBy(*group_by).agg(F.bool_or("__keep").alias("__any"))
    cols = [c for c in df.columns]
    first = d.groupBy(*group_by).agg(F.min(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("__row"))).alias("__m"))
    fallback = first.join(any_pass, list(group_by)).where(~F.col("__any")).select("__m.__row.*")
    return d.where("__keep").drop("__keep").unionByName(fallback)


def fill_skipped_answers(
    df: DataFrame, block: Sequence[str], default, *, gate: str | None = None, gate_values: Sequence = ()
) -> DataFrame:
    """In a question block, NULL becomes ``default`` when the gate has one of ``gate_values``
    or any other question of the block is answered (the question was skipped, not unasked)."""
    answered = [F.col(c).isNotNull() for c in block]
    any_answered = answered[0]
    for a in answered[1:]:
        any_answered = any_answered | a
    gated = F.coalesce(F.col(gate).isin(list(gate_values)), F.lit(False)) if gate else F.lit(False)
    return df.withColumns(
        {c: F.when(F.col(c).isNull() & (gated | any_answered), F.lit(default)).otherwise(F.col(c)) for c in block}
    )


def fill_nulls(column: str, value=0, *, floating: bool = False) -> Column:
    """NULL (and NaN when ``floating``) becomes a constant."""
    c = F.col(column)
    if floating:
        c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return F.coalesce(c, F.lit(value))


def null_before_date(df: DataFrame, columns: Sequence[str], date_column: str, date: str) -> DataFrame:
    """NULL answers recorded before the question existed (``date_column`` before ``date``)."""
    before = F.col(date_column) < F.lit(date).cast("timestamp_ntz")
    return df.withColumns({c: F.when(~F.coalesce(before, F.lit(False)), F.col(c)) for c in columns})
