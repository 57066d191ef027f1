"""Join operators: NULL-safe keys, overlays, lookups, cell patches and sample linkage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    null_safe_on: Sequence[str] = (),
    on: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Equi-join where ``null_safe_on`` keys match NULL to NULL; keys are coalesced."""
    keys = list(null_safe_on) + list(on)
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in null_safe_on] + [left[c] == r[f"__r_{c}"] for c in on]
    joined = left.join(r, reduce(lambda a, b: a & b, cond), how)
    out = joined.withColumns({c: F.coalesce(left[c], r[f"__r_{c}"]) for c in keys})
    return out.drop(*[f"__r_{c}" for c in keys])


def spread_nulls(key: Column, by: Column) -> Column:
    """A text key for left joins in which each NULL becomes a value of its own that matches nothing.

    So rows without a key are dealt over all tasks rather than sent to one.
    """
    return F.coalesce(key, F.concat(F.lit("\0"), F.xxhash64(by).cast("string")))


def overlay_join(left: DataFrame, right: DataFrame, on: Sequence[str], keep_right_only: bool = False) -> DataFrame:
    """Left join in which non-NULL right values overwrite shared columns."""
    shared = [c for c in right.columns if c in left.columns and c not in on]
    extra = [c for c in right.columns if c not in left.columns]
    r = right.select(*on, *[F.col(c).alias(f"__r_{c}") for c in shared], *(extra if keep_right_only else []))
    out = left.join(r, list(on), "left")
    return out.withColumns({c: F.coalesce(F.col(f"__r_{c}"), F.col(c)) for c in shared}).drop(
        *[f"__r_{c}" for c in shared]
    )


def fill_from_lookup(df: DataFrame, lookup: DataFrame, target: str, on: Sequence[str], missing="N/A") -> DataFrame:
    """Fill only NULLs of ``target`` from a lookup, using ``missing`` if it has none either."""
    r = lookup.select(*on, F.col(target).alias("__lk"))
    out = df.join(r, list(on), "left")
    return out.withColumn(target, F.coalesce(F.col(target), F.col("__lk"), F.lit(missing))).drop("__lk")


def apply_cell_patches(
    df: DataFrame,
    patches: DataFrame,
    *,
    id_column: str,
    dataset_name: str | None = None,
    protected: Sequence[str] = (),
) -> DataFrame:
    """Compare-and-set edits from a long patch table.

    A patch ``(id_column_name, id, dataset_name, target_column_name,
    old_value, new_value)`` sets a cell to ``new_value`` (cast to the column
    type, NULL if that fails) where the row's id matches and the cell, as
    text, equals ``old_value`` NULL-safely.  Unknown targets and ids do
    nothing, and a patch whose old value does not match never blocks another;
    of several that match, the greatest new value is taken.  Patches are
    folded into one map per id and joined once, so the table is scanned once
    whatever the number of patches.
    """
    p = patches.where(F.col("id_column_name") == id_column)
    if dataset_name is not None:
        p = p.where(F.col("dataset_name") == dataset_name)
    targets = [c for c in df.columns if c != id_column and c not in protected]
    p = p.where(F.col("target_column_name").isin(targets)).select(
        "id", "target_column_name", "old_value", "new_value"
    ).distinct()
    p = p.groupBy("id", "target_column_name").agg(F.collect_list(F.struct("old_value", "new_value")).alias("__p"))
    per_id = p.groupBy(F.col("id").alias("__pid")).agg(
        F.map_from_entries(F.collect_list(F.struct("target_column_name", "__p"))).alias("__patch")
    )
    joined = df.join(per_id, df[id_column].cast("string") == per_id["__pid"], "left")
    dtypes = dict(df.dtypes)
    edits = {}
    for c in targets:
        hits = _matching_patches(F.try_element_at(F.col("__patch"), F.lit(c)), F.col(c).cast("string"))
        new = F.array_max(hits)["new_value"]
        edits[c] = F.when(F.size(hits) > 0, new if dtypes[c] == "string" else new.try_cast(dtypes[c])).otherwise(F.col(c))
    return joined.withColumns(edits).drop("__pid", "__patch")


def _matching_patches(patches: Column, cell: Column) -> Column:
    return F.filter(patches, lambda patch: patch["old_value"].eqNullSafe(cell))


def link_full_outer(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    key_name: str,
) -> DataFrame:
    """Full outer join on normalised keys, with ``left_side`` / ``right_side`` markers.

    Rows whose key is NULL cannot match; they bypass the shuffle join and are
    appended, so a mass of NULL keys never lands in one partition.
    """
    lk = left.withColumn("__lk", left_key).withColumn("left_side", F.lit(True))
    rk = right.withColumn("__rk", right_key).withColumn("right_side", F.lit(True))
    l_null, l_key = lk.where(F.col("__lk").isNull()), lk.where(F.col("__lk").isNotNull())
    r_null, r_key = rk.where(F.col("__rk").isNull()), rk.where(F.col("__rk").isNotNull())
    joined = l_key.join(r_key, l_key["__lk"] == r_key["__rk"], "full_outer")
    joined = joined.withColumn(key_name, F.coalesce(F.col("__lk"), F.col("__rk")))
    cols = [c for c in joined.columns if c not in ("__lk", "__rk")]
    out = joined.select(*cols)
    l_rest = l_null.withColumn(key_name, F.lit(None).cast("string")).drop("__lk")
    r_rest = r_null.withColumn(key_name, F.lit(None).cast("string")).drop("__rk")
    out = out.unionByName(l_rest, allowMissingColumns=True).unionByName(r_rest, allowMissingColumns=True)
    return out.withColumns(
        {
            "left_side": F.coalesce(F.col("left_side"), F.lit(False)),
            "right_side": F.coalesce(F.col("right_side"), F.lit(False)),
        }
    )
