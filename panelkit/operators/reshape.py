"""Reshaping: evolving unions, unpivots of numbered families, multi-select flags."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_evolving(frames: Sequence[DataFrame], column_order: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL by name of frames whose columns differ; missing columns become typed NULLs."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.select(*column_order) if column_order else out


def unpivot_numbered(
    df: DataFrame,
    keep: Sequence[str],
    stems: Mapping[str, str],
    positions: Sequence[int],
    position_name: str = "slot",
) -> DataFrame:
    """Parallel numbered families ``{stem}{k}`` become one row per position k.

    ``stems`` maps a column stem (such as ``"vaccine_date_"``) to its output
    name.  Positions whose values are all NULL are kept.
    """
    structs = [
        F.struct(F.lit(k).alias(position_name), *[F.col(f"{stem}{k}").alias(out) for stem, out in stems.items()])
        for k in positions
    ]
    return df.select(*keep, F.explode(F.array(*structs)).alias("__u")).select(*keep, "__u.*")


def numbered_positions(columns: Sequence[str], stem: str) -> list[int]:
    """Positions k for which ``{stem}{k}`` exists (stem + number, nothing longer)."""
    pat = re.compile(rf"^{re.escape(stem)}(\d+)$")
    return sorted(int(m.group(1)) for c in columns if (m := pat.match(c)))


def multiselect_to_flags(
    df: DataFrame, column: str, options: Mapping[str, str], *, sep: str = ";", true_value: str = "Yes"
) -> DataFrame:
    """For each known option a column that is ``true_value`` when selected, else NULL.

    Pieces are trimmed and compared case-sensitively; an array column is used as is.
    """
    dtype = df.schema[column].dataType.simpleString()
    arr = F.col(column) if dtype.startswith("array") else F.split(F.col(column), re.escape(sep))
    arr = F.transform(arr, lambda s: F.trim(s))
    return df.withColumns(
        {out: F.when(F.array_contains(arr, F.lit(opt)), F.lit(true_value)) for opt, out in options.items()}
    )


def flags_to_multiselect(df: DataFrame, out: str, columns: Sequence[str], true_value, sep: str = "") -> DataFrame:
    """Join the names of the columns holding ``true_value``; empty string if none."""
    parts = [F.when(F.col(c) == F.lit(true_value), F.lit(c)) for c in columns]
    return df.withColumn(out, F.concat_ws(sep, *parts))


def unpivot_by_name(
    df: DataFrame, keep: Sequence[str], pattern: str, names: Sequence[str], value_name: str
) -> DataFrame:
    """Columns whose names match ``pattern`` become rows; regex groups give ``names``.

    Group values are returned as strings; NULL cells are kept.
    """
    rx = re.compile(pattern)
    matched = [(c, rx.match(c)) for c in df.columns]
    structs = [
        F.struct(*[F.lit(m.group(i + 1)).alias(n) for i, n in enumerate(names)], F.col(c).alias(value_name))
        for c, m in matched
        if m
    ]
    return df.select(*keep, F.explode(F.array(*structs)).alias("__u")).select(*keep, "__u.*")


#: More different options than this are taken for free text rather than a multi-select.
MOST_OPTIONS = 1000


def options(column: str, sep: str = ";") -> Column:
    """The options of a multi-select: its pieces, trimmed, without empty ones."""
    return F.filter(F.transform(F.split(column, re.escape(sep), -1), lambda piece: F.trim(piece)), lambda piece: piece != "")


def _indicator(option: Column, prefix: str) -> Column:
    return F.lower(F.regexp_replace(F.concat(F.lit(f"{prefix}_"), option), "[^A-Za-z0-9]+", "_"))


def array_to_indicators(
    df: DataFrame, column: str, prefix: str, *, sep: str = ";", true_false: tuple[str, str] = ("Yes", "No")
) -> tuple[DataFrame, list[str]]:
    """Add one column for each option that occurs in ``column``; returns the names of the new columns too.

    A first pass finds the options. Each names a column: the prefix and the option, with other characters than ASCII
    letters and digits as ``_``. Options with the same name share a column. A NULL answer is NULL in all of them.
    """
    names = df.select(F.explode(options(column, sep)).alias("option")).distinct()
    names = names.select(_indicator(F.col("option"), prefix).alias("name")).distinct().orderBy("name").limit(MOST_OPTIONS + 1)
    found = [r.name for r in names.collect()]
    if len(found) > MOST_OPTIONS:
        raise ValueError(f"{column} has more than {MOST_OPTIONS} options")
    own = F.transform(options(column, sep), lambda option: _indicator(option, prefix))
    yes, no = map(F.lit, true_false)
    out = df.withColumn("__own", own)
    out = out.withColumns({n: F.when(F.array_contains("__own", n), yes).when(F.col(column).isNotNull(), no) for n in found})
    return out.drop("__own"), found


def json_to_array(column: str, element_type: str = "string"):
    """Parse JSON text into an array (NULL when it does not parse)."""
    return F.from_json(F.col(column), f"array<{element_type}>")


def array_to_text(column: str, sep: str = ";"):
    return F.array_join(F.col(column), sep)


def concat_family(df: DataFrame, prefix: str, out: str, sep: str = "") -> DataFrame:
    """Concatenate same-prefix columns in name order; NULL if any is NULL."""
    cols = sorted(c for c in df.columns if c.startswith(prefix))
    joined = F.concat(*[F.col(c).cast("string") for i, c in enumerate(cols)]) if not sep else F.when(
        ~reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]), F.concat_ws(sep, *cols)
    )
    return df.withColumn(out, joined)


def collapse_multivalue(column: str, check: Sequence[str], if_listed: str, if_not_listed: str, sep: str = ";"):
    """Replace a multi-valued cell by one of two labels by whether it holds a listed value; single values stay."""
    c = F.col(column)
    parts = F.transform(F.split(c, re.escape(sep)), lambda s: F.trim(s))
    multi = F.size(parts) > 1
    listed = F.arrays_overlap(parts, F.array(*[F.lit(v) for v in check]))
    return F.when(multi & listed, F.lit(if_listed)).when(multi, F.lit(if_not_listed)).otherwise(c)
