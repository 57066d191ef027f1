"""Design weights from the household sample frame and small-area populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.dates import age_exact
from panelkit.functions.recode import named_buckets
from panelkit.operators import impute, reshape
from panelkit.operators import weights as W
from panelkit.operators.weights import rake
from panelkit.plans.ingest import normalise_sex
from panelkit.plans.tables import households_with_area, survey_area_population, table
from panelkit.sources.storage import materialize


def _frame(spark: SparkSession, root: str) -> DataFrame:
    """Households with an area, their survey area, cohort and the area population."""
    hh = households_with_area(spark, root).withColumn("survey_area_code", F.col("area_survey_area_code"))
    pop = survey_area_population(table(spark, root, "areas"))
    return hh.join(F.broadcast(pop), "survey_area_code", "left")


def label_newest_batch(spark: SparkSession, root: str) -> DataFrame:
    """'new' for households of the latest sample date and batch, else 'previous'."""
    hh = table(spark, root, "households")
    return W.label_newest(hh, "sample_date", "sample_batch").select("household_id", "sample_type")


def _labelled_frame(spark: SparkSession, root: str) -> DataFrame:
    f = _frame(spark, root)
    labels = label_newest_batch(spark, root)
    return f.join(labels, "household_id")


def base_weights(spark: SparkSession, root: str) -> DataFrame:
    """First-phase weights: area population over sampled households for new households."""
    f = _labelled_frame(spark, root)
    out = W.base_weights(f, "population", ["survey_area_code"], "household_id", "previous_design_weight")
    return out.select("household_id", "survey_area_code", "cohort", "sample_type", "design_weight")


def combine_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights adjusted by the effective sample size of each area and cohort."""
    f = _frame(spark, root).where(F.col("previous_design_weight").isNotNull())
    out = W.combine_weights(f, "previous_design_weight", "survey_area_code", "cohort")
    return out.select("household_id", "survey_area_code", "cohort", "n_eff", "combined_weight")


def scale_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights rescaled so each survey area sums to its household population."""
    f = _frame(spark, root).where(F.col("previous_design_weight").isNotNull())
    out = W.scale_to_population(f, "previous_design_weight", "survey_area_code", "population")
    return out.select("household_id", "survey_area_code", "scaled_weight")


def tranche_factor(spark: SparkSession, root: str) -> DataFrame:
    """Eligible-to-sampled ratio and excess percentage for eligible latest-tranche households."""
    f = _frame(spark, root)
    out = W.tranche_factors(f, "survey_area_code", "tranche_number", "tranche_eligible")
    return out.select("household_id", "tranche_factor", "excess_pct")


def check_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per survey area: do rounded weights sum to the population, with none negative or missing?"""
    f = _frame(spark, root)
    return W.check_weight_sums(f, "previous_design_weight", "survey_area_code", "population")


def interpolate_population(spark: SparkSession, root: str, *, month: int = 3) -> DataFrame:
    """Household count of each area interpolated for a month between last year and this year."""
    a = table(spark, root, "areas")
    return a.select(
        "lsoa_code",
        W.interpolate_months("households_previous", "households_current", month).alias("households_interpolated"),
    )


def unpivot_population(spark: SparkSession, root: str) -> DataFrame:
    """One row per area, sex and five-year age band from the population columns."""
    a = table(spark, root, "areas")
    long = reshape.unpivot_by_name(a, ["lsoa_code"], r"^([mf])(\d+)$", ["__sex", "__age"], "population")
    return long.select(
        "lsoa_code",
        F.upper("__sex").alias("sex"),
        F.col("__age").cast("int").alias("age_lower"),
        F.col("population").cast("int").alias("population"),
    )


def weighted_sample(spark: SparkSession, root: str, *, seed: int = 42) -> DataFrame:
    """One household per survey area drawn with probability proportional to its previous weight."""
    f = _frame(spark, root).where(F.col("previous_design_weight") > 0)
    drawn = impute.weighted_sample(f, ["survey_area_code"], "previous_design_weight", 1, seed=seed, key="household_id")
    return drawn.select("survey_area_code", "household_id")


def first_phase_weights(spark: SparkSession, root: str) -> DataFrame:
    """Base weights scaled to each area's population (the first-phase weight)."""
    f = _labelled_frame(spark, root)
    b = W.base_weights(f, "population", ["survey_area_code"], "household_id", "previous_design_weight")
    return W.scale_to_population(b, "design_weight", "survey_area_code", "population", "first_phase_weight")


def subsample_weights(spark: SparkSession, root: str) -> DataFrame:
    """Second-phase weights for subsampled households.

    New households take their first-phase weight and previous ones keep
    their weight.  When any stratum's eligible households exceed those
    sampled (excess above 0), previous latest-tranche households take the
    first-phase weight times the tranche factor and the weights are
    recombined by effective sample size.  Finally each area is rescaled to
    its population.
    """
    f = first_phase_weights(spark, root)
    f = materialize(W.tranche_factors(f, "survey_area_code", "tranche_number", "tranche_eligible"))
    any_excess = f.select(F.max(F.coalesce(F.col("excess_pct"), F.lit(0.0)) > 0)).scalar()
    fp = F.col("first_phase_weight").cast("double")
    raw = (
        F.when(F.col("sample_type") == "new", fp)
        .when(any_excess & F.col("tranche_factor").isNotNull(), fp * F.col("tranche_factor"))
        .otherwise(F.col("previous_design_weight"))
    )
    f = f.withColumn("raw_second_phase", raw)
    combined = W.combine_weights(f.where(F.col("raw_second_phase").isNotNull()), "raw_second_phase",
                                 "survey_area_code", "cohort", "__combined")
    combined = combined.withColumn(
        "__w", F.when(any_excess, F.col("__combined")).otherwise(F.col("raw_second_phase"))
    )
    out = W.scale_to_population(combined, "__w", "survey_area_code", "population", "second_phase_weight")
    out = out.select("household_id", "survey_area_code", "cohort", "sample_type", "raw_second_phase", "second_phase_weight")
    return materialize(out)


def design_weights(spark: SparkSession, root: str) -> DataFrame:
    """First- and second-phase weights per household, with each area's checks of both attached."""
    first = materialize(first_phase_weights(spark, root)).select(
        "household_id", "survey_area_code", "cohort", "sample_type", "first_phase_weight", "population"
    )
    second = subsample_weights(spark, root).select("household_id", "second_phase_weight")
    return with_weight_checks(first.join(second, "household_id", "left")).drop("population")


def with_weight_checks(w: DataFrame) -> DataFrame:
    """Whether each phase's weights sum to their area's population, with none negative or missing.

    Adds ``first_phase_passed`` and ``second_phase_passed``, and the counts of negative and missing weights and the
    sums behind them.
    """
    area, checks = F.col("survey_area_code").alias("__area"), None
    for phase in ("first_phase", "second_phase"):
        weighed = w.withColumn("__w", F.col(f"{phase}_weight").cast("double"))
        found = W.check_weight_sums(weighed, "__w", "survey_area_code", "population").select(
            area,
            F.col("passed").alias(f"{phase}_passed"),
            F.col("weight_sum").alias(f"{phase}_sum"),
            F.col("n_negative").alias(f"{phase}_negative"),
            F.col("n_null").alias(f"{phase}_missing"),
        )
        checks = found if checks is None else checks.join(found, "__area")
    return w.join(checks, w["survey_area_code"] == F.col("__area"), "left").drop("__area")


CALIBRATION_AGES = {0: "0-24", 25: "25-34", 35: "35-49", 50: "50-69", 70: "70+"}
CALIBRATION_CYCLES = 20


def calibrate_weights(spark: SparkSession, root: str, *, at: str = "2022-01-01", cycles: int = CALIBRATION_CYCLES) -> DataFrame:
    """Participants' weights, scaled in turns to the population of survey areas and of regions by sex and age.

    All participants of one survey area, region, sex and age band are scaled alike. So the turns need only the summed
    weight of each such cell, of which there are no more than the areas allow; participants then take their cell's factor.
    """
    homes = households_with_area(spark, root).where(F.col("previous_design_weight") > 0).select(
        "household_id",
        F.col("previous_design_weight").alias("weight"),
        F.col("area_survey_area_code").alias("survey_area_code"),
        F.col("area_region_code").alias("region_code"),
    )
    age = age_exact("date_of_birth", F.lit(at).cast("date"))
    people = table(spark, root, "participants").join(homes, "household_id").where(age.between(0, 105))
    people = people.select(
        "participant_id", "survey_area_code", "region_code", normalise_sex("sex").alias("sex"),
        named_buckets(age, CALIBRATION_AGES).alias("age_band"), "weight",
    ).where(F.col("sex").isNotNull())

    population = unpivot_population(spark, root).join(table(spark, root, "areas").select("lsoa_code", "survey_area_code", "region_code"), "lsoa_code")
    sex = F.when(F.col("sex") == "M", "Male").otherwise("Female").alias("sex")
    band = named_buckets("age_lower", CALIBRATION_AGES).alias("age_band")
    population = population.select("survey_area_code", "region_code", sex, band, F.coalesce("population", F.lit(0)).alias("n"))
    cell = ["survey_area_code", "region_code", "sex", "age_band"]
    cells = people.groupBy(*cell).agg(F.sum("weight").alias("weight")).toPandas()
    margins = []
    for keys in (cell[:1], cell[1:]):
        wanted = population.groupBy(*keys).agg(F.sum("n").alias("n")).toPandas().set_index(keys)["n"]
        groups = cells.groupby(keys)
        margins.append((groups.ngroup().to_numpy(), wanted.reindex(groups.size().index).to_numpy(float)))
    cells["factor"] = rake(cells.pop("weight").to_numpy(float), margins, cycles)
    schema = "survey_area_code string, region_code string, sex string, age_band string, factor double"
    factors = spark.createDataFrame(list(cells.itertuples(index=False, name=None)), schema)
    scaled = people.join(F.broadcast(factors), cell)
    return scaled.select("participant_id", *cell, (F.col("weight") * F.col("factor")).alias("calibrated_weight"))
