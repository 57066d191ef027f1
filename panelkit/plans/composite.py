"""Composite survey jobs built from the operators: harmonisation, clean-up, jobs, answers, demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import dates as D
from panelkit.functions import text as X
from panelkit.functions.random import hash_uniform
from panelkit.functions.recode import age_band_labels, decision_table, named_buckets, recode
from panelkit.operators import fill, impute, joins, reshape
from panelkit.plans.cleaning import SYMPTOM_COLUMNS, SYMPTOM_OPTIONS, form_status
from panelkit.plans.ingest import normalise_sex
from panelkit.plans.tables import households_with_area, table, visit_panel, visits_once
from panelkit.sources.storage import materialize

# Coarser work-status codings used by older questionnaire versions.
WORK_STATUS_V0 = {
    "Employed": "Employed",
    "Self-employed": "Self-employed",
    "Furloughed (temporarily not working)": "Furloughed (temporarily not working)",
    "Not working (unemployed, retired, long-term sick etc.)": "Not working (unemployed, retired, long-term sick etc.)",
    "Retired": "Not working (unemployed, retired, long-term sick etc.)",
    "Student": "Student",
    "Child under 5": "Student",
}
WORK_STATUS_V1 = {
    "Employed": "Employed and currently working",
    "Self-employed": "Self-employed and currently working",
    "Furloughed (temporarily not working)": "Employed and currently not working",
    "Not working (unemployed, retired, long-term sick etc.)": "Looking for paid work and able to start",
    "Retired": "Retired",
    "Student": "5y and older in full-time education",
    "Child under 5": "Child under 5y not attending child care",
}
WORK_STATUS_V2 = {
    "Employed": "Employed",
    "Self-employed": "Self-employed",
    "Furloughed (temporarily not working)": "Furloughed",
    "Not working (unemployed, retired, long-term sick etc.)": "Not working",
    "Retired": "Retired",
    "Student": "Student",
    "Child under 5": "Under 5",
}
VISIT_STATUSES = ("Completed", "Cancelled", "Missed", "Partially Completed")
WINDOW_EARLY_DAYS = 4


def best_visit_time(df: DataFrame) -> F.Column:
    """First candidate time inside [window start - 4 days, window end]; else the delivered time.

    Digital forms (versions 3-4) take the completion, then the form start;
    earlier versions keep the recorded visit time.
    """
    lo = F.col("window_start") - F.make_dt_interval(F.lit(WINDOW_EARLY_DAYS))
    hi = F.col("window_end")

    def inside(c):
        return F.when(F.col(c).between(lo, hi), F.col(c))

    digital = F.col("questionnaire_version").isin(3, 4)
    return F.when(
        digital, F.coalesce(inside("survey_completed_datetime"), inside("form_start_datetime"), F.col("visit_datetime"))
    ).otherwise(F.col("visit_datetime"))


def harmonise_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every questionnaire version brought to one vocabulary.

    Barcodes are repaired (version 3 prefers the corrected, then the
    participant-entered barcode when the issued one was marked wrong), the
    version-4 multi-select fills the symptom questions, the visit time comes
    from the response window, statuses get one coding and work status is
    given in all three codings.
    """
    v = visits_once(spark, root)
    v3 = F.col("questionnaire_version") == 3
    issued_wrong = F.coalesce(F.col("swab_barcode_correct") == "No", F.lit(False))
    swab_raw = F.when(v3 & issued_wrong, F.coalesce("swab_barcode_entered", "swab_sample_barcode")).otherwise(
        F.col("swab_sample_barcode")
    )
    v = v.withColumn("__swab_raw", swab_raw)
    v = reshape.multiselect_to_flags(v, "symptoms_selected", SYMPTOM_OPTIONS, sep=";")
    sel = dict(zip(SYMPTOM_COLUMNS, list(SYMPTOM_OPTIONS.values())[:5]))
    v4 = F.col("questionnaire_version") == 4
    symptoms = {
        c: F.when(v4 & F.col("symptoms_selected").isNotNull(), F.when(F.col(s) == "Yes", "Yes").otherwise("No")).otherwise(
            F.col(c)
        )
        for c, s in sel.items()
    }
    status = F.when(F.col("questionnaire_version").isin(3, 4), form_status("survey_completed_datetime", "survey_flushed"))
    status = status.otherwise(F.when(F.col("visit_status").isin(*VISIT_STATUSES), F.col("visit_status")))
    out = v.withColumns(symptoms).select(
        "visit_id",
        "participant_id",
        "questionnaire_version",
        best_visit_time(v).alias("visit_datetime"),
        status.alias("visit_status"),
        X.repair_barcode("__swab_raw", X.SWAB_PREFIXES).alias("swab_sample_barcode"),
        X.repair_barcode("blood_sample_barcode", X.BLOOD_PREFIXES).alias("blood_sample_barcode"),
        *SYMPTOM_COLUMNS,
        "work_status",
        recode("work_status", WORK_STATUS_V0, default=None).alias("work_status_v0"),
        recode("work_status", WORK_STATUS_V1, default=None).alias("work_status_v1"),
        recode("work_status", WORK_STATUS_V2, default=None).alias("work_status_v2"),
    )
    return out


KEEP_ORIGINAL = ("visit_status", "work_status", "think_had_covid", "vaccine_doses", "swab_sample_barcode")


def post_union_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """After combining versions: check the key, apply corrections keeping originals, add ids and combined answers.

    Rows whose visit id occurs more than once are flagged; patched columns
    keep an ``_original`` copy; the response id joins participant and visit
    ids.
    """
    v = visits_once(spark, root)
    counts = v.groupBy("visit_id").agg(F.count(F.lit(1)).alias("__n"))
    v = v.join(counts, "visit_id").withColumn("visit_id_repeated", F.col("__n") > 1).drop("__n")
    v = v.withColumns({f"{c}_original": F.col(c) for c in KEEP_ORIGINAL})
    v = joins.apply_cell_patches(
        v, table(spark, root, "cell_patches"), id_column="visit_id", dataset_name="survey_responses",
        protected=[f"{c}_original" for c in KEEP_ORIGINAL] + ["visit_id_repeated"],
    )
    v = v.withColumn("unique_participant_response_id", F.concat_ws("-", "participant_id", "visit_id"))
    v = with_combined_answers(v, table(spark, root, "participants"))
    return v.select(
        "visit_id", "unique_participant_response_id", "visit_id_repeated",
        *[x for c in KEEP_ORIGINAL for x in (c, f"{c}_original")],
        "work_health_care", "work_social_care", "work_person_facing_now", "household_had_covid",
    )


# (output, work_sector, work_direct_contact) rules; NULL matches only NULL; the last match wins.
# Any other sector is "No", and a visit without a sector has no category.
HEALTH_CARE_RULES = (
    ("Yes, health care, not patient-facing", ["Health care"], ["No"]),
    ("Yes, primary or secondary care, patient-facing", ["Health care"], ["Yes"]),
    ("Yes, health care, contact unknown", ["Health care"], [None, "Don't know"]),
)
SOCIAL_CARE_RULES = (
    ("Yes, social care, not resident-facing", ["Social care"], ["No"]),
    ("Yes, care or residential home, resident-facing", ["Social care"], ["Yes"]),
    ("Yes, social care, contact unknown", ["Social care"], [None, "Don't know"]),
)


def with_combined_answers(v: DataFrame, participants: DataFrame) -> DataFrame:
    """Health and social care work by contact, person-facing now (with age overrides), and
    whether the participant or someone else in the household thought they had COVID."""
    p = participants.select("participant_id", "date_of_birth")
    v = v.join(p, "participant_id", "left").withColumn("__age", D.age_exact("date_of_birth", "visit_datetime"))
    health = decision_table(HEALTH_CARE_RULES, ["work_sector", "work_direct_contact"], otherwise="No")
    social = decision_table(SOCIAL_CARE_RULES, ["work_sector", "work_direct_contact"], otherwise="No")
    answered = F.col("work_sector").isNotNull()
    v = v.withColumns({"work_health_care": F.when(answered, health), "work_social_care": F.when(answered, social)})
    facing = F.col("work_health_care").startswith("Yes, primary") | F.col("work_social_care").startswith("Yes, care")
    age = F.col("__age")
    v = v.withColumn(
        "work_person_facing_now",
        F.when((age < 16) | (age >= 75), "No").when(facing, "Yes").when(F.col("work_sector").isNotNull(), "No"),
    )
    day = F.to_date("visit_datetime")
    hh = (
        v.where(F.col("visit_datetime").isNotNull())
        .groupBy("household_id", day.alias("__day"))
        .agg(F.count_if(F.col("think_had_covid") == "Yes").alias("__yes"))
    )
    v = v.withColumn("__day", day).join(hh, ["household_id", "__day"], "left")
    self_yes = F.coalesce(F.col("think_had_covid") == "Yes", F.lit(False))
    others_yes = (F.coalesce(F.col("__yes"), F.lit(0)) - self_yes.cast("int")) > 0
    v = v.withColumn(
        "household_had_covid",
        F.when(self_yes, "Yes, I have").when(others_yes, "Yes, someone in my household has").otherwise("No"),
    )
    return v.drop("__age", "__day", "__yes", "date_of_birth")


def combine_answers(spark: SparkSession, root: str) -> DataFrame:
    """Care setting by contact, person-facing now with age overrides, and self versus household answers."""
    v = with_combined_answers(visits_once(spark, root), table(spark, root, "participants"))
    return v.select("visit_id", "work_health_care", "work_social_care", "work_person_facing_now", "household_had_covid")


CARE_SECTORS = ("Health care", "Social care")


def job_history(spark: SparkSession, root: str) -> DataFrame:
    """Jobs carried forward across visits, contact answers nulled outside care sectors,
    patient-facing categories from sector, contact and age."""
    v = visits_once(spark, root).where(F.col("visit_datetime").isNotNull())
    v = fill.carry_forward(
        v, visit_panel(spark, root), ["work_status", "work_sector", "work_main_job_title", "work_main_job_role", "work_direct_contact"]
    )
    v = v.withColumn(
        "work_direct_contact", F.when(F.col("work_sector").isin(*CARE_SECTORS), F.col("work_direct_contact"))
    )
    v = with_combined_answers(v, table(spark, root, "participants"))
    return v.select(
        "visit_id", "participant_id", "work_status", "work_sector", "work_main_job_title", "work_main_job_role",
        "work_direct_contact", "work_health_care", "work_social_care", "work_person_facing_now",
    )


PLACEHOLDER_BIRTH_DATE = "1900-01-01"
ETHNICITY_DONOR_COVARIATES = ("survey_area_code", "sex")


def _register_with_geography(spark: SparkSession, root: str) -> DataFrame:
    p = table(spark, root, "participants").withColumn("sex", normalise_sex("sex"))
    hh = households_with_area(spark, root).select(
        "household_id",
        F.col("area_survey_area_code").alias("survey_area_code"),
        F.col("area_country_name").alias("country_name"),
    )
    return p.join(hh, "household_id", "left")


def impute_nearest_donor(spark: SparkSession, root: str, *, seed: int = 42) -> DataFrame:
    """Missing ethnicity from the nearest donor pool by survey area and sex, allocated by quota."""
    p = _register_with_geography(spark, root).select("participant_id", "survey_area_code", "sex", "ethnicity")
    out = impute.impute_with_flags(
        p,
        "ethnicity",
        lambda df: impute.impute_nearest_donor(df, "ethnicity", ETHNICITY_DONOR_COVARIATES, key="participant_id", seed=seed),
        "nearest_donor",
    )
    return out.select("participant_id", "ethnicity", "ethnicity_is_imputed", "ethnicity_imputation_method")


#: Work statuses that count as one when people are compared with donors.
EMPLOYED = ("Employed", "Self-employed", "Furloughed (temporarily not working)")
BIRTH_DONOR_COVARIATES = ("region_code", "household_size", "work_group")


def with_donor_profile(p: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Participants with what they are compared in to find donors: region, household size and latest known work status."""
    homes = households_with_area(spark, root).select("household_id", F.col("area_region_code").alias("region_code"))
    n = p.groupBy("household_id").agg(F.count("*").alias("n"))
    size = F.when(F.col("n") >= 5, "5+").otherwise(F.col("n").cast("string")).alias("household_size")
    homes = n.join(homes, "household_id", "left").select("household_id", "region_code", size)
    known = table(spark, root, "visits").where(F.col("work_status").isNotNull()).groupBy("participant_id")
    latest = known.agg(F.max(F.struct("visit_datetime", "visit_id", "work_status"))["work_status"].alias("latest"))
    group = F.when(F.col("latest").isin(*EMPLOYED), "Employed").otherwise(F.coalesce("latest", F.lit("Unknown")))
    return p.join(homes, "household_id").join(latest, "participant_id", "left").withColumn("work_group", group).drop("latest")


def _known_birth(part) -> F.Column:
    """The year or month of birth; NULL if the date is missing, the placeholder or after enrolment."""
    born = F.col("date_of_birth")
    known = (F.to_date(born) != F.lit(PLACEHOLDER_BIRTH_DATE).cast("date")) & ~F.coalesce(born > F.col("enrolment_datetime"), F.lit(False))
    return F.when(known, part(born))


def impute_birth_date_frame(p: DataFrame, *, seed: int) -> DataFrame:
    """Impute missing or invalid birth dates: year and month from the nearest donors, then a random day.

    A month that begins after the participant's enrolment is taken from the last year in which it does not, and a
    date in the month of enrolment is not after it.
    """
    d = p.withColumns({"__year": _known_birth(F.year), "__month": _known_birth(F.month)})
    d = d.withColumn("__bad", F.col("__year").isNull())
    d = impute.impute_nearest_donor(d, ["__year", "__month"], BIRTH_DONOR_COVARIATES, key="participant_id", seed=seed)
    enrolled = F.to_date("enrolment_datetime")
    last = F.year(enrolled) - (F.col("__month") > F.month(enrolled)).cast("int")
    first = F.make_date(F.least("__year", last), F.col("__month"), F.lit(1))
    days = F.datediff(F.least(F.last_day(first), enrolled), first) + 1
    u = hash_uniform(seed, "birth_day", "participant_id")
    imputed = F.date_add(first, F.floor(u * days).cast("int")).cast("timestamp_ntz")
    return d.withColumns(
        {
            "date_of_birth": F.when(F.col("__bad"), imputed).otherwise(F.col("date_of_birth")),
            "date_of_birth_is_imputed": F.when(F.col("__bad") & imputed.isNotNull(), 1).otherwise(0),
        }
    ).drop("__bad", "__year", "__month")


def impute_birth_date(spark: SparkSession, root: str, *, seed: int = 42) -> DataFrame:
    """Birth dates with invalid or missing ones imputed, and a flag."""
    p = with_donor_profile(table(spark, root, "participants"), spark, root)
    return impute_birth_date_frame(p, seed=seed).select("participant_id", "date_of_birth", "date_of_birth_is_imputed")


def donor_quotas(spark: SparkSession, root: str) -> DataFrame:
    """How many recipients of each profile take each birth month and year from donors, and within which bounds."""
    covariates = list(BIRTH_DONOR_COVARIATES)
    p = with_donor_profile(table(spark, root, "participants"), spark, root)
    p = materialize(p.select(*covariates, _known_birth(F.year).alias("year"), _known_birth(F.month).alias("month")))
    donors = p.where(F.col("year").isNotNull())
    profiles = p.where(F.col("year").isNull()).groupBy(*covariates).agg(F.count("*").alias("recipients"))
    profiles, levels = impute.nearest_levels(profiles, donors.select(*covariates).distinct(), dict.fromkeys(covariates, 1.0))
    profiles, parts = materialize(profiles), []
    for part in ("month", "year"):
        values = donors.groupBy(*covariates, F.col(part).alias("value")).agg(F.count("*").alias("donors"))
        pairs = impute.donor_quotas(profiles, levels, values, covariates)
        quotas = pairs.groupBy(*covariates, F.lit(part).alias("part"), "value").agg(
            F.first("recipients").alias("recipients"),
            (F.sum(F.col("recipients") * F.col("donors")) / F.first("pool")).alias("expected"),
            F.sum("certain").alias("certain"),
            (F.sum("certain") + F.least(F.count_if(F.col("rest") > 0), F.first("left"))).alias("at_most"),
        )
        parts.append(quotas)
    return parts[0].union(parts[1])


DEMOGRAPHIC_AGE_BOUNDS = (2, 12, 17, 25, 35, 50, 70)


def complete_demographics(spark: SparkSession, root: str, *, seed: int = 42, as_of: str = "2022-01-01") -> DataFrame:
    """Every participant with geography, ethnicity, sex, birth date and age band, imputing what is missing.

    Ethnicity: household mode, then nearest donors by area and sex.  Sex: the
    area's observed share.  Birth date: donors for year and month by region, household size and work, then a random day.  Each imputed column records whether and how it was imputed.
    """
    p = _register_with_geography(spark, root)
    p = impute.impute_with_flags(p, "ethnicity", lambda df: impute.impute_mode(df, "ethnicity", ["household_id"]), "household_mode")
    p = impute.impute_binary_by_share(p, "sex", ["survey_area_code"], "Female", "Male", seed=seed, key="participant_id")
    p = p.withColumnRenamed("is_imputed", "sex_is_imputed")
    p = impute.impute_with_flags(
        p,
        "ethnicity",
        lambda df: impute.impute_nearest_donor(df, "ethnicity", ETHNICITY_DONOR_COVARIATES, key="participant_id", seed=seed),
        "nearest_donor",
    )
    p = impute_birth_date_frame(with_donor_profile(p, spark, root), seed=seed)
    age = D.age_exact("date_of_birth", F.lit(as_of).cast("date"))
    p = p.withColumns({"age": age, "age_band": named_buckets(age, age_band_labels(DEMOGRAPHIC_AGE_BOUNDS))})
    return p.select(
        "participant_id", "household_id", "survey_area_code", "country_name", "ethnicity", "ethnicity_is_imputed",
        "ethnicity_imputation_method", "sex", "sex_is_imputed", "date_of_birth", "date_of_birth_is_imputed", "age",
        "age_band",
    )
