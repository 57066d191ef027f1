"""Checks of single cells by rules that are kept as table rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ``check`` is one of CHECKS; the other columns hold what it needs. ``high_column`` bounds a date by another cell of the row.
RULES = "rule string, column_name string, check string, pattern string, options array<string>, low string, high string, high_column string"

CHECKS = ("given", "matches", "one of", "number between", "date between")
#: Up to so many rules go to every task; more are joined as Spark sees fit.
BROADCAST_RULES = 10_000


def _as_text(df: DataFrame, column: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS") if _is_time(df, column) else F.col(column).cast("string")


def _is_time(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("date", "timestamp", "timestamp_ntz")


def _fails(check: Column, value: Column, rule: Column, other: Column) -> Column:
    """Whether a cell breaks a rule; a bound that is NULL, or compared with NULL, is kept."""
    number, at = value.try_cast("double"), value.try_cast("timestamp_ntz")
    beyond = (at < rule["low"].try_cast("timestamp_ntz"), at > rule["high"].try_cast("timestamp_ntz"), at > other.try_cast("timestamp_ntz"))
    outside = (number < rule["low"].try_cast("double"), number > rule["high"].try_cast("double"))
    no = F.lit(False)
    return (
        F.when(check == "given", value.isNull())
        .when(check == "matches", ~F.call_function("rlike", value, rule["pattern"]))
        .when(check == "one of", ~F.array_contains(rule["options"], value))
        .when(check == "number between", F.coalesce(outside[0], no) | F.coalesce(outside[1], no))
        .when(check == "date between", F.coalesce(beyond[0], no) | F.coalesce(beyond[1], no) | F.coalesce(beyond[2], no))
    )


def failing_cells(df: DataFrame, rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The cells of ``df`` that break one of ``rules``: (keys, rule, column_name, value).

    Rows of ``rules`` are as in ``RULES``. Only columns that a rule names are read; each becomes a row that is joined
    with its rules. Values are text, dates without their time. Text is compared exactly, and apart from 'given' no
    check fails on a NULL. A rule over an unknown column or with an unknown check raises an error.
    """
    wanted = rules.select("column_name", "check", "high_column").distinct().collect()  # one row for each column and check at most
    names = {r.column_name for r in wanted} | {r.high_column for r in wanted if r.high_column}
    unknown = [*names.difference(df.columns), *({r.check for r in wanted} - {*CHECKS})]
    if unknown:
        raise ValueError(f"no such column or check: {', '.join(map(str, unknown))}")
    judged, bounds = ({r[k] for r in wanted if r[k]} for k in ("column_name", "high_column"))
    cells = [F.struct(F.lit(n).alias("column_name"), _as_text(df, n).alias("value"), F.lit(_is_time(df, n)).alias("is_time")) for n in sorted(judged)]
    bound = F.create_map(*(x for n in sorted(bounds) for x in (F.lit(n), _as_text(df, n)))).cast("map<string,string>")
    rows = df.select(*keys, bound.alias("bounds"), F.explode(F.array(*cells)).alias("cell")).select(*keys, "bounds", "cell.*")
    by_column = rules.select("column_name", F.struct(*rules.columns).alias("by")).distinct()
    joined = rows.join(F.broadcast(by_column) if rules.count() <= BROADCAST_RULES else by_column, "column_name")
    value, by = F.col("value"), F.col("by")
    broken = joined.where(_fails(by["check"], value, by, F.try_element_at("bounds", by["high_column"])))
    shown = F.when(F.col("is_time"), F.substring(value, 1, 10)).otherwise(value)
    return broken.select(*keys, by["rule"].alias("rule"), "column_name", shown.alias("value"))
