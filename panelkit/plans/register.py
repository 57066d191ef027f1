"""The sample frame and the participant register: new samples, corrections, shared ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.joins import null_safe_join
from panelkit.operators.windows import dense_ids
from panelkit.plans.occupation import job_key, resolve_code_conflicts
from panelkit.plans.tables import area_lookup, table, visits_once
from panelkit.sources.storage import materialize


def surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """A dense number for every household that any table names, in ascending order of its id."""
    tables = [table(spark, root, name).select("household_id") for name in ("households", "participants", "visits")]
    ids = materialize(reduce(DataFrame.union, tables).where(F.col("household_id").isNotNull()).distinct())
    return dense_ids(ids, "household_id", "household_seq")


def match_flags(spark: SparkSession, root: str) -> DataFrame:
    """Which values of each household of the new sample agree with the previous sample frame."""
    columns = ("lsoa_code", "cohort", "tranche_eligible")
    previous = table(spark, root, "households").select("household_id", *[F.col(c).alias(f"previous_{c}") for c in columns])
    flags = [F.when(F.col(c) == F.col(f"previous_{c}"), 1).alias(f"matched_{c}") for c in columns]
    new = table(spark, root, "new_sample").select("household_id", *columns)
    return new.join(previous, "household_id", "left").select("household_id", *columns, *flags)


def build_sample_frame(spark: SparkSession, root: str) -> DataFrame:
    """The previous sample frame and the new sample in one table, with current area codes and geography."""
    households, new = table(spark, root, "households"), table(spark, root, "new_sample")
    next_batch = (households.agg(F.max("sample_batch")).first()[0] or 0) + 1
    columns = ["household_id", "lsoa_code", "cohort", "tranche_eligible", "sample_date"]
    both = households.select(*columns, F.lit("previous").alias("sample_type"), "sample_batch", "previous_design_weight").union(
        new.select(*columns, F.lit("new"), F.lit(next_batch), F.lit(None).cast("double"))
    )
    area = area_lookup(table(spark, root, "areas")).select("area_key", F.struct("lsoa_code", "survey_area_code", "country_name").alias("area"))
    return both.join(area, F.col("lsoa_code") == F.col("area_key"), "left").select(
        "household_id", "sample_type", F.coalesce("area.lsoa_code", "lsoa_code").alias("lsoa_code"), "area.survey_area_code",
        "area.country_name", "cohort", "tranche_eligible", "sample_batch", "sample_date", "previous_design_weight",
    )


def keyed_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The register with study corrections: a cohort per participant, an ethnicity for everyone who gave it.

    Only delivered values are looked up. Of several corrections of one value, the greatest new value counts.
    """
    corrections = table(spark, root, "value_corrections")
    new = F.max("new_value").alias("new_value")
    cohorts = corrections.where((F.col("target_column_name") == "cohort") & F.col("participant_id").isNotNull())
    cohorts = cohorts.groupBy("participant_id", F.col("old_value").alias("cohort")).agg(new.alias("new_cohort"))
    names = corrections.where((F.col("target_column_name") == "ethnicity") & F.col("participant_id").isNull())
    names = names.groupBy(F.col("old_value").alias("ethnicity")).agg(new.alias("new_ethnicity"), F.lit(True).alias("corrected"))
    areas = table(spark, root, "households").select("household_id", "lsoa_code")
    p = table(spark, root, "participants").select("participant_id", "household_id", "cohort", "ethnicity")
    p = p.join(cohorts, ["participant_id", "cohort"], "left").join(names, "ethnicity", "left").join(areas, "household_id", "left")
    return p.select(
        "participant_id", "household_id", F.coalesce("new_cohort", "cohort").alias("cohort"),
        F.when(F.col("corrected"), F.col("new_ethnicity")).otherwise(F.col("ethnicity")).alias("ethnicity"), "lsoa_code",
    )


def enrich_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses with the register's household and cohort, the household's weight and the occupation code of the job text."""
    v = job_key(visits_once(spark, root), "work_main_job_title", "work_main_job_role")
    silent = F.col("work_main_job_title").isNull() & F.col("work_main_job_role").isNull()
    v = v.select("visit_id", "participant_id", "job_title", "job_role", silent.alias("silent"))
    weights = table(spark, root, "households").select("household_id", F.col("previous_design_weight").alias("design_weight"))
    people = table(spark, root, "participants").select("participant_id", "household_id", "cohort").join(weights, "household_id", "left")
    codes = resolve_code_conflicts(spark, root).where(F.col("status") == "resolved").select("job_title", "job_role", "occupation_code")
    texts = v.where(F.col("job_title").isNotNull()).select("job_title", "job_role").distinct()
    coded = null_safe_join(texts, codes, null_safe_on=["job_role"], on=["job_title"]).select(
        F.struct("job_title", "job_role").alias("text"), "occupation_code"
    )
    v = v.join(people, "participant_id", "left").join(coded, F.struct("job_title", "job_role").eqNullSafe(F.col("text")), "left")
    return v.select(
        "visit_id", "participant_id", "household_id", "cohort", "design_weight",
        F.when(F.col("silent"), "uncodeable").otherwise(F.col("occupation_code")).alias("occupation_code"),
    )
