"""Imputation: group mode, binary draws by share, hot-deck donors, weighted sampling, memos.

Randomness comes from :func:`panelkit.functions.random.hash_uniform`, so every
draw is repeatable for a seed and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit import panel as pk
from panelkit.functions.random import hash_uniform
from panelkit.panel import Panel
from panelkit.sources.storage import materialize


def impute_mode(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Fill NULLs with the group's unique most common non-NULL value; ties impute nothing.

    Computed with two grouped aggregations (value counts, then the unique
    maximum), never a window over the group.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*group_by, column).agg(F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(*group_by).agg(
        F.max(F.struct("__n", F.col(column).alias("v"))).alias("__top"),
        F.max("__n").alias("__max"),
        F.count_if(F.lit(True)).alias("__values"),
    )
    ties = counts.join(best.select(*group_by, "__max"), list(group_by)).where(F.col("__n") == F.col("__max"))
    unique = ties.groupBy(*group_by).agg(F.count(F.lit(1)).alias("__k"), F.first(column).alias("__mode")).where(
        F.col("__k") == 1
    )
    out = df.join(unique.select(*group_by, "__mode"), list(group_by), "left")
    return out.withColumn(column, F.coalesce(F.col(column), F.col("__mode"))).drop("__mode")


def impute_with_flags(
    df: DataFrame, column: str, imputer: Callable[[DataFrame], DataFrame], method: str
) -> DataFrame:
    """Run an imputer, fill only NULLs, and keep ``_is_imputed`` / ``_imputation_method``.

    The flag is sticky: a value imputed by an earlier imputer stays flagged
    with its earlier method.
    """
    flag, meth = f"{column}_is_imputed", f"{column}_imputation_method"
    if flag not in df.columns:
        df = df.withColumn(flag, F.lit(0))
    if meth not in df.columns:
        df = df.withColumn(meth, F.lit(None).cast("string"))
    before = df.withColumn("__was_null", F.col(column).isNull())
    after = imputer(before)
    filled = F.col("__was_null") & F.col(column).isNotNull()
    return after.withColumns(
        {
            flag: F.when(filled, 1).otherwise(F.col(flag)).cast("int"),
            meth: F.when(filled, F.lit(method)).otherwise(F.col(meth)),
        }
    ).drop("__was_null")


def impute_binary_by_share(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    first_value: str,
    second_value: str,
    *,
    seed: int,
    key: str,
) -> DataFrame:
    """Draw NULLs as ``first_value`` with the group's observed share of it, else ``second_value``.

    Groups without observations and rows with a NULL group stay NULL.  Adds
    ``is_imputed`` (1 for drawn rows).
    """
    shares = (
        df.where(F.col(column).isNotNull())
        .groupBy(*group_by)
        .agg((F.count_if(F.col(column) == first_value) / F.count(F.lit(1))).alias("__p"))
    )
    out = df.join(shares, list(group_by), "left")
    can = F.col(column).isNull() & F.col("__p").isNotNull()
    for g in group_by:
        can = can & F.col(g).isNotNull()
    u = hash_uniform(seed, f"share:{column}", key)
    draw = F.when(u < F.col("__p"), F.lit(first_value)).otherwise(F.lit(second_value))
    return out.withColumns(
        {column: F.when(can, draw).otherwise(F.col(column)), "is_imputed": F.when(can, 1).otherwise(0)}
    ).drop("__p")


def weighted_sample(
    df: DataFrame, group_by: Sequence[str], weight: str, k: int, *, seed: int, key: str
) -> DataFrame:
    """Per group, draw ``k`` rows without replacement with probability proportional to weight.

    Each row gets the key ``-ln(u) / weight`` (Efraimidis and Spirakis, 2006)
    from a repeatable uniform; the ``k`` smallest keys win, which has the
    distribution of successive weighted draws.  The ranking window carries a
    limit, which Spark evaluates partially before the shuffle.
    """
    u = hash_uniform(seed, f"weighted:{weight}", key)
    scored = df.where(F.col(weight) > 0).withColumn("__key", -F.log(u) / F.col(weight))
    w = Window.partitionBy(*group_by).orderBy("__key", key)
    return scored.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__key", "__r")


def merge_previous_imputations(df: DataFrame, memo: DataFrame, id_column: str, column: str) -> DataFrame:
    """Fill a still-missing value from a memo of earlier imputations; observed values win."""
    meth = f"{column}_imputation_method"
    m = memo.select(id_column, F.col(column).alias("__memo"), F.col(meth).alias("__memo_m"))
    out = df.join(m, id_column, "left")
    use = F.col(column).isNull() & F.col("__memo").isNotNull()
    current_m = F.col(meth) if meth in df.columns else F.lit(None).cast("string")
    return out.withColumns(
        {column: F.when(use, F.col("__memo")).otherwise(F.col(column)), meth: F.when(use, F.col("__memo_m")).otherwise(current_m)}
    ).drop("__memo", "__memo_m")


def _agree(columns: Sequence[str], prefix: str) -> Column:
    """Equal values in all columns, NULL equal to NULL."""
    return reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in columns])


def nearest_levels(
    profiles: DataFrame, donors: DataFrame, weights: Mapping[str, float], maximum_distance: float | None = None
) -> tuple[DataFrame, list[tuple[str, ...]]]:
    """How each profile agrees with its nearest donors: ``profiles`` with a ``level``, and the agreeing columns of each level.

    The distance of two profiles is the total weight, positive, of the columns in which they differ. A profile that is as
    near to donors agreeing in one way as in another has a row for each. Both inputs hold distinct profiles.
    """
    columns = list(weights)
    levels = [keep for r in range(len(columns) + 1) for keep in combinations(columns, r)]
    distances = [sum(weights[c] for c in columns if c not in keep) for keep in levels]
    found = profiles
    for i, keep in enumerate(levels):
        if keep:
            own = donors.select(*(F.col(c).alias(f"__{i}_{c}") for c in keep)).distinct().withColumn(f"__{i}", F.lit(True))
            found = found.join(own, _agree(keep, f"__{i}_"), "left")
        else:
            found = found.withColumn(f"__{i}", F.lit(True))
    within = [F.lit(maximum_distance is None or d <= maximum_distance) for d in distances]
    at = F.array(*(F.when(F.col(f"__{i}") & near, F.struct(F.lit(d).alias("far"), F.lit(i).alias("level"))) for i, (d, near) in enumerate(zip(distances, within, strict=True))))
    found = found.select(*profiles.columns, F.array_compact(at).alias("at"))
    nearest = F.filter("at", lambda x: x["far"] == F.array_min("at")["far"])
    return found.select(*profiles.columns, F.explode(F.transform(nearest, lambda x: x["level"])).alias("level")), levels


def donor_quotas(profiles: DataFrame, levels: Sequence[tuple[str, ...]], donors: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """What each recipient profile takes from its nearest donors.

    ``profiles`` has the covariates, ``recipients`` (how many) and ``level``, as ``nearest_levels`` gives it; ``donors`` the
    covariates, ``value`` and ``donors``. Of n recipients, a donor profile's value with d of the p donors in the pool gets
    n * d / p. Returns a row for each of these pairs: ``certain``, the whole part; ``rest``, what remains of it in
    ``1 / pool``; and ``left``, the recipients that the whole parts of all pairs leave over.
    """
    pairs = []
    for i, keep in enumerate(levels):
        own = profiles.where(F.col("level") == i).drop("level")
        if keep:
            renamed = donors.withColumnsRenamed({c: f"__d_{c}" for c in covariates})
            pairs.append(own.join(renamed, _agree(keep, "__d_")))
        else:
            every = donors.select(F.collect_list(F.struct(*(F.col(c).alias(f"__d_{c}") for c in covariates), "value", "donors"))).scalar()
            pairs.append(own.select("*", F.inline(every)))
    pool = reduce(DataFrame.unionByName, pairs)
    profile = Window.partitionBy(*covariates)
    pool = pool.withColumn("pool", F.sum("donors").over(profile))
    quota = F.col("recipients") * F.col("donors")
    pool = pool.withColumns({"certain": F.call_function("div", quota, F.col("pool")), "rest": quota % F.col("pool")})
    donor = F.struct(*(f"__d_{c}" for c in covariates)).alias("donor")
    left = (F.col("recipients") - F.sum("certain").over(profile)).alias("left")
    return pool.select(*covariates, "recipients", donor, "value", "donors", "pool", "certain", "rest", left)


def impute_nearest_donor(
    df: DataFrame,
    columns: str | Sequence[str],
    covariates: Sequence[str],
    *,
    key: str,
    seed: int,
    weights: Mapping[str, float] | None = None,
    maximum_distance: float | None = None,
) -> DataFrame:
    """Fill missing ``columns`` from the nearest donors, allocated by quota: see ``donor_quotas``.

    Recipients that the whole parts leave over go to different pairs with a rest, drawn in proportion to it; recipients
    are assigned to values in a random order. Rows that miss the first column are recipients, all others donors. Several
    columns are drawn apart from each other, but from the same donors, which are looked for once.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    df = materialize(df)
    missing = F.col(columns[0]).isNull()
    donors, recipients = df.where(~missing), df.where(missing)
    profiles = recipients.groupBy(*covariates).agg(F.count("*").alias("recipients"))
    distances = {c: float((weights or {}).get(c, 1.0)) for c in covariates}
    profiles, levels = nearest_levels(profiles, donors.select(*covariates).distinct(), distances, maximum_distance)
    profiles = materialize(profiles)
    profile = Window.partitionBy(*covariates)
    for i, column in enumerate(columns):
        values = donors.groupBy(*covariates, F.col(column).alias("value")).agg(F.count("*").alias("donors"))
        pool = donor_quotas(profiles, levels, values, covariates)
        u = hash_uniform(seed + i, "donor", F.struct(*covariates).cast("string"), F.struct("donor", "value").cast("string"))
        drawn = F.row_number().over(profile.orderBy(F.when(F.col("rest") > 0, -F.log(u) / F.col("rest")).asc_nulls_last(), "donor", "value"))
        slots = pool.withColumn("slots", F.col("certain") + (drawn <= F.col("left")).cast("int"))
        slots = slots.groupBy(*covariates, "value").agg(F.sum("slots").alias("slots"))
        slots = slots.withColumn("__hi", F.sum("slots").over(profile.orderBy("value")))
        ranges = slots.groupBy(*covariates).agg(F.array_sort(F.collect_list(F.struct("__hi", "value"))).alias("__ranges"))
        ranges = ranges.withColumnsRenamed({c: f"__r_{c}" for c in covariates})
        order = F.floor(hash_uniform(seed + i, "slot", key) * F.lit(4294967296.0)).cast("long")
        recipients = recipients.withColumns({"__ukey": order, "__pkey": F.col(key).cast("string")})
        # Random order of recipients within a profile; the panel scan splits very large profiles.
        recipients = pk.scan(recipients, Panel(list(covariates), ("__ukey", "__pkey")), [pk.row_number("__slot")])
        recipients = recipients.join(ranges, _agree(covariates, "__r_"), "left")
        pick = F.try_element_at(F.filter("__ranges", lambda r: r["__hi"] >= F.col("__slot")), F.lit(1))["value"]
        recipients = recipients.withColumn(column, pick).select(*df.columns)
    return donors.unionByName(recipients)
