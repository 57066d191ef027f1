"""Design-weight arithmetic over a sample frame: base, combined, scaled and checked weights."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_newest(df: DataFrame, date_column: str, batch_column: str, out: str = "sample_type") -> DataFrame:
    """'new' on rows holding both the table's latest date and latest batch, else 'previous'."""
    latest_date = df.select(F.max(date_column)).scalar()
    latest_batch = df.select(F.max(batch_column)).scalar()
    newest = (F.col(date_column) == latest_date) & (F.col(batch_column) == latest_batch)
    return df.withColumn(out, F.when(F.coalesce(newest, F.lit(False)), "new").otherwise("previous"))


def base_weights(
    df: DataFrame, population: str, group_by: Sequence[str], unit: str, previous: str, sample_type: str = "sample_type"
) -> DataFrame:
    """New rows: population / distinct new units in the group; previous rows keep ``previous``."""
    counts = df.where(F.col(sample_type) == "new").groupBy(*group_by).agg(F.count_distinct(unit).alias("__units"))
    out = df.join(counts, list(group_by), "left")
    new_w = F.try_divide(F.col(population).cast("double"), F.col("__units"))
    return out.withColumn(
        "design_weight", F.when(F.col(sample_type) == "new", new_w).otherwise(F.col(previous).cast("double"))
    ).drop("__units")


def effective_sample_size(df: DataFrame, weight: str, group_by: Sequence[str], out: str = "n_eff") -> DataFrame:
    """Per group: ``n / (1 + (sd / mean)^2)``, or 0 when n < 2 or the mean is 0."""
    stats = df.groupBy(*group_by).agg(
        F.count(weight).alias("__n"), F.avg(weight).alias("__mean"), F.stddev_samp(weight).alias("__sd")
    )
    deff = 1 + F.pow(F.col("__sd") / F.col("__mean"), 2)
    n_eff = F.when((F.col("__n") < 2) | (F.col("__mean") == 0), F.lit(0.0)).otherwise(F.col("__n") / deff)
    stats = stats.select(*group_by, n_eff.alias(out))
    return df.join(stats, list(group_by), "left")


def combine_weights(
    df: DataFrame, weight: str, area: str, cohort: str, out: str = "combined_weight"
) -> DataFrame:
    """Multiply each weight by n_eff / S, S summing every row's cohort n_eff over the area."""
    d = effective_sample_size(df, weight, [area, cohort])
    s = d.groupBy(area).agg(F.sum("n_eff").alias("__s"))
    d = d.join(s, area, "left")
    return d.withColumn(out, F.when(F.col("__s") != 0, F.col(weight) * F.col("n_eff") / F.col("__s"))).drop("__s")


def scale_to_population(
    df: DataFrame, weight: str, area: str, population: str, out: str = "scaled_weight"
) -> DataFrame:
    """Rescale so each area's weights sum to its population, as decimal(38,20)."""
    sums = df.groupBy(area).agg(F.sum(weight).alias("__sw"))
    d = df.join(sums, area, "left")
    scaled = F.when(F.col("__sw") != 0, F.col(weight) * F.col(population) / F.col("__sw"))
    return d.withColumn(out, scaled.cast("decimal(38,20)")).drop("__sw")


def tranche_factors(
    df: DataFrame, stratum: str, tranche: str, eligible: str, yes: str = "Yes"
) -> DataFrame:
    """Eligible / sampled households per stratum for eligible rows of the latest tranche.

    Adds ``tranche_factor`` and ``excess_pct`` (NULL for other rows).
    """
    latest = df.select(F.max(tranche)).scalar()
    is_elig = F.coalesce(F.col(eligible) == yes, F.lit(False))
    in_latest = F.coalesce(F.col(tranche) == latest, F.lit(False))
    counts = df.groupBy(stratum).agg(
        F.count_if(is_elig).alias("__elig"), F.count_if(is_elig & in_latest).alias("__sampled")
    )
    d = df.join(counts, stratum, "left")
    target = is_elig & in_latest
    factor = F.try_divide(F.col("__elig"), F.col("__sampled"))
    excess = F.try_divide(100.0 * (F.col("__elig") - F.col("__sampled")), F.col("__sampled"))
    return d.withColumns(
        {"tranche_factor": F.when(target, factor.cast("double")), "excess_pct": F.when(target, excess.cast("double"))}
    ).drop("__elig", "__sampled")


def check_weight_sums(
    df: DataFrame, weight: str, area: str, population: str, *, digits: int = 0
) -> DataFrame:
    """One row per area: rounded sum equals the population, and no weight is negative or NULL."""
    agg = df.groupBy(area).agg(
        F.coalesce(F.sum(weight), F.lit(0.0)).cast("double").alias("weight_sum"),
        F.first(population).cast("long").alias("population"),
        F.count_if(F.col(weight) < 0).alias("n_negative"),
        F.count_if(F.col(weight).isNull()).alias("n_null"),
    )
    ok = F.round(F.col("weight_sum"), digits) == F.col("population")
    return agg.select(
        area, "weight_sum", "population", ok.alias("sum_ok"), "n_negative", "n_null",
        (ok & (F.col("n_negative") == 0) & (F.col("n_null") == 0)).alias("passed"),
    )


def interpolate_months(previous, current, month: int):
    """(a * previous + b * current) / 12 with (a, b) = (6 - m, 6 + m) for m < 6, else (18 - m, m - 6)."""
    a, b = (6 - month, 6 + month) if month < 6 else (18 - month, month - 6)
    p = F.col(previous) if isinstance(previous, str) else previous
    c = F.col(current) if isinstance(current, str) else current
    return (F.lit(a) * p + F.lit(b) * c) / F.lit(12.0)


def rake(cells: np.ndarray, margins: Sequence[tuple[np.ndarray, np.ndarray]], cycles: int) -> np.ndarray:
    """Factors that make the sums of ``cells`` agree with each margin in turn, ``cycles`` times over.

    A margin is (group of each cell, wanted sum of each group). Groups that sum to 0 are left as they are.
    """
    factors = np.ones_like(cells)
    for _ in range(cycles):
        for group, wanted in margins:
            sums = np.bincount(group, cells * factors, len(wanted))
            factors *= np.where(sums > 0, wanted / np.where(sums > 0, sums, 1), 1)[group]
    return factors
