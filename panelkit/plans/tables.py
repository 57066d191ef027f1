"""Loading the survey tables and the shared first steps of many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.panel import Panel

# The order of a participant's visits: time, then visit id as tie-break.
VISIT_PANEL = Panel("participant_id", ("visit_datetime", "visit_id"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def deliveries_once(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Rows equal in every column except the source file count once."""
    return df.drop(file_column).dropDuplicates()


def visits_once(spark: SparkSession, root: str) -> DataFrame:
    """Visits with redelivered copies collapsed (``source_file`` dropped)."""
    return deliveries_once(table(spark, root, "visits"))


def visit_keys(spark: SparkSession, root: str) -> DataFrame:
    """Participant and visit time of every delivered row: a cheap source for finding
    participants with so many visits that panel scans split them."""
    return table(spark, root, "visits").select("participant_id", "visit_datetime")


def visit_panel(spark: SparkSession, root: str) -> Panel:
    """The visit panel, finding participants with very many visits from the raw rows."""
    return VISIT_PANEL.with_hot_source(visit_keys(spark, root))


def dated_visits(spark: SparkSession, root: str) -> DataFrame:
    """``visits_once`` restricted to rows that have a visit time."""
    return visits_once(spark, root).where(F.col("visit_datetime").isNotNull())


def area_lookup(areas: DataFrame) -> DataFrame:
    """Map any small-area code, current or old vintage, to its current areas row.

    A current code wins over an old one; an old code claimed by several
    areas resolves to the smallest current code.  The result has one row per
    ``area_key`` and is bounded by the (fixed) areas table.
    """
    cols = [c for c in areas.columns]
    current = areas.select(F.col("lsoa_code").alias("area_key"), *cols)
    old = (
        areas.where(F.col("old_lsoa_code").isNotNull())
        .join(areas.select(F.col("lsoa_code").alias("old_lsoa_code")), "old_lsoa_code", "left_anti")
        .groupBy(F.col("old_lsoa_code").alias("area_key"))
        .agg(F.min(F.struct(*cols)).alias("a"))
        .select("area_key", "a.*")
    )
    return current.unionByName(old)


def households_with_area(spark: SparkSession, root: str, *, keep_unmatched: bool = False) -> DataFrame:
    """Households with their current area row (columns prefixed ``area_``).

    ``area_lsoa_code`` is the current code.  Unmatched households are left
    out unless ``keep_unmatched``.
    """
    hh = table(spark, root, "households")
    areas = table(spark, root, "areas")
    look = area_lookup(areas)
    look = look.select("area_key", *[F.col(c).alias(f"area_{c}") for c in areas.columns])
    joined = hh.join(F.broadcast(look), hh["lsoa_code"] == look["area_key"], "left" if keep_unmatched else "inner")
    return joined.drop("area_key")


def survey_area_population(areas: DataFrame) -> DataFrame:
    """Household population per survey area: sum of ``households_current``."""
    return areas.groupBy("survey_area_code").agg(F.sum("households_current").cast("long").alias("population"))


def participants_with_country(spark: SparkSession, root: str) -> DataFrame:
    """Participants with the country of their household's area (NULL if none)."""
    p = table(spark, root, "participants")
    hh = households_with_area(spark, root).select("household_id", F.col("area_country_name").alias("country_name"))
    return p.join(hh, "household_id", "left")
