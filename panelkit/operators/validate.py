"""Row validation: ordered rules whose failure messages are collected per row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def annotate_failures(df: DataFrame, rules: Sequence[tuple[str, Column]], out: str = "errors") -> DataFrame:
    """Add ``out``: messages of the rules whose *failure test* is true, in rule order.

    A rule's test is the condition under which the row fails; a NULL test
    passes.  An empty array means every rule passed.
    """
    msgs = [F.when(F.coalesce(test, F.lit(False)), F.lit(msg)) for msg, test in rules]
    arr = F.array_compact(F.array(*msgs)) if msgs else F.array().cast("array<string>")
    return df.withColumn(out, arr)


def outcomes(df: DataFrame, valid: Column, errors: str = "errors") -> DataFrame:
    """Each row as ``valid`` or ``invalid`` in the column ``outcome``, and once more as ``failure`` for each error.

    Written with ``partitionBy("outcome")``, one pass over the data makes all three tables.
    """
    own = F.when(valid, "valid").otherwise("invalid")
    row = F.struct(own.alias("outcome"), F.lit(None).cast("string").alias("failure"))
    failed = F.transform(errors, lambda e: F.struct(F.lit("failure").alias("outcome"), e.alias("failure")))
    return df.select("*", F.explode(F.concat(F.array(row), failed)).alias("to")).select(*df.columns, "to.*")


def in_range(c: Column, low=None, high=None, *, inclusive=(True, True), allow_null=False) -> Column:
    """True when ``c`` lies within the bounds (literals or columns)."""
    test = F.lit(True)
    if low is not None:
        lo = low if isinstance(low, Column) else F.lit(low)
        test = test & ((c >= lo) if inclusive[0] else (c > lo))
    if high is not None:
        hi = high if isinstance(high, Column) else F.lit(high)
        test = test & ((c <= hi) if inclusive[1] else (c < hi))
    return (test | c.isNull()) if allow_null else test


def duplicated_key_flag(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Flag every row whose key occurs on more than one row (grouped count joined back)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return df.join(counts, list(keys), "left").withColumn(out, F.col("__n") > 1).drop("__n")


def rule_counts(errors_df: DataFrame, errors: str, priority: Mapping[str, int], default_priority: int = 9999):
    """Failures per message with a priority (``default_priority`` when unlisted)."""
    counts = errors_df.select(F.explode(errors).alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
    prio = F.lit(default_priority)
    for msg, p in priority.items():
        prio = F.when(F.col("rule") == msg, F.lit(p)).otherwise(prio)
    return counts.withColumn("priority", prio.cast("int"))
