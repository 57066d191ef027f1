"""Reports: completion matrices, review samples and coded exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.random import hash_uniform
from panelkit.functions.recode import recode, yes_no_code
from panelkit.plans.tables import visits_once
from panelkit.sources import text_files

WINDOW_DAYS = 14


def _completion_days(df: DataFrame) -> DataFrame:
    """Add the window day of a full completion and of a partial one."""
    start = F.to_date("window_start")
    full = F.col("survey_completed_datetime").isNotNull()
    partial = ~full & F.coalesce(F.col("survey_flushed"), F.lit(False))
    return df.withColumns(
        {
            "__full": full,
            "__partial": partial,
            "__full_day": F.when(full, F.datediff(F.to_date("survey_completed_datetime"), start) + 1),
            "__partial_day": F.when(partial, F.datediff(F.to_date("form_start_datetime"), start) + 1),
        }
    )


def completion_matrix_by(df: DataFrame, group: Column, group_name: str, *, days: int = WINDOW_DAYS, totals: bool = True):
    """Full and partial completions by window day 1..``days`` per group, zero-filled.

    One grouped aggregation computes every day's counts (partial
    aggregation, so a large group costs no more than a small one); the
    per-day rows are then unfolded from that single row per group.
    """
    d = _completion_days(df).withColumn(group_name, group)
    aggs = [F.count(F.lit(1)).alias("window_rows"), F.count_if("__full").alias("full_total"),
            F.count_if("__partial").alias("partial_total")]
    for k in range(1, days + 1):
        aggs.append(F.count_if(F.col("__full_day") == k).alias(f"__f{k}"))
        aggs.append(F.count_if(F.col("__partial_day") == k).alias(f"__p{k}"))
    per_group = d.groupBy(group_name).agg(*aggs)
    cells = F.explode(
        F.array(*[F.struct(F.lit(k).alias("day"), F.col(f"__f{k}").alias("full"), F.col(f"__p{k}").alias("partial"))
                  for k in range(1, days + 1)])
    )
    out = per_group.select(group_name, "window_rows", "full_total", "partial_total", cells.alias("__c"))
    cols = [
        group_name,
        F.col("__c.day").alias("day"),
        F.col("__c.full").alias("full"),
        F.col("__c.partial").alias("partial"),
        (F.col("__c.full") / F.col("window_rows")).alias("full_rate"),
        (F.col("__c.partial") / F.col("window_rows")).alias("partial_rate"),
        "window_rows",
    ]
    if totals:
        cols += ["full_total", "partial_total"]
    return out.select(*cols)


def _digital_windows(spark: SparkSession, root: str) -> DataFrame:
    return visits_once(spark, root).where(
        F.col("questionnaire_version").isin(3, 4) & F.col("window_start").isNotNull()
    )


def completion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Completions by day of window for each window start day, as counts and rates."""
    return completion_matrix_by(_digital_windows(spark, root), F.to_date("window_start"), "window_start")


def completion_by_period(spark: SparkSession, root: str, *, period_days: int = 28) -> DataFrame:
    """The completion matrix over consecutive periods anchored at the earliest window start."""
    v = _digital_windows(spark, root)
    anchor = v.select(F.min(F.to_date("window_start"))).scalar()
    offset = F.floor(F.datediff(F.to_date("window_start"), anchor) / F.lit(period_days)) * period_days
    period = F.date_add(anchor, offset.cast("int"))
    return completion_matrix_by(v, period, "period_start", totals=False)


def review_sample(spark: SparkSession, root: str, *, per_stratum: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable random sample of visits for manual review, ``per_stratum`` per work sector.

    Each visit gets a uniform from a hash of (seed, visit id); the smallest
    ``per_stratum`` per sector are drawn.  The ranking window carries a limit,
    which Spark applies partially before the shuffle, so a large sector does
    not move all its rows to one task.
    """
    v = visits_once(spark, root).groupBy("visit_id").agg(F.min("work_sector").alias("work_sector"))
    u = hash_uniform(seed, "review_sample", "visit_id")
    w = Window.partitionBy("work_sector").orderBy(u, "visit_id")
    drawn = v.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= per_stratum)
    return drawn.select("visit_id", "work_sector", F.lit(0).alias("review_decision"))


# Export codes of the work status answer.
WORK_STATUS_CODES = {
    "Employed": 1,
    "Self-employed": 2,
    "Furloughed (temporarily not working)": 3,
    "Not working (unemployed, retired, long-term sick etc.)": 4,
    "Retired": 5,
    "Student": 6,
    "Child under 5": 7,
}


def export_coded(spark: SparkSession, root: str) -> DataFrame:
    """Completed visits with labels mapped to numeric codes, ready for a delimited export."""
    v = visits_once(spark, root).where(F.col("visit_status") == "Completed")
    return v.select(
        "visit_id",
        "participant_id",
        F.date_format("visit_datetime", "yyyy-MM-dd").alias("visit_date"),
        recode("work_status", WORK_STATUS_CODES, default=None).cast("int").alias("work_status_code"),
        yes_no_code("think_had_covid").cast("int").alias("think_had_covid_code"),
    )


def write_coded_export(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the coded visits as one file, ``coded/visits.txt``, and its manifest."""
    coded = export_coded(spark, root)
    place = [F.lit("coded").alias("folder"), F.lit("visits.txt").alias("file_name"), F.lit("|".join(coded.columns)).alias("header")]
    return text_files.write(coded.select(*place, text_files.record(coded.columns).alias("record")), out, coded.columns)
