"""Occupation text: cleaning keys, memoised coding, prioritised classification and overrides."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import dates as D
from panelkit.functions.text import squash_upper
from panelkit.operators import classify
from panelkit.operators.events import apply_rules
from panelkit.operators.joins import null_safe_join, spread_nulls
from panelkit.operators.terms import TermRule, judge_texts
from panelkit.plans.tables import table, visits_once
from panelkit.sources.storage import materialize

# Prioritised job-text labels: (label, pattern, tier); tier 1 hides tier 2.
PRIORITY_RULES = (
    ("health", r"NURSE|DOCTOR|PARAMEDIC|MIDWIFE|PHARMACIST|DENTIST|PHYSIO", 1),
    ("care", r"CARE", 1),
    ("education", r"TEACH|LECTUR|NURSERY", 2),
    ("student", r"STUDENT|STUDYING", 2),
)


def job_text(title, role) -> F.Column:
    return F.upper(F.concat_ws(" ", F.col(title), F.col(role)))


def classify_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Labels of each distinct (job title, job role) from the highest tier with a match."""
    v = table(spark, root, "visits").select("work_main_job_title", "work_main_job_role").distinct()
    return v.select(
        "work_main_job_title",
        "work_main_job_role",
        classify.labels_by_priority(job_text("work_main_job_title", "work_main_job_role"), PRIORITY_RULES).alias("labels"),
    )


def job_key(df: DataFrame, title: str, role: str) -> DataFrame:
    """Lookup key: trimmed, space-collapsed, upper-cased title and role (NULL kept)."""
    return df.withColumns({"job_title": squash_upper(title), "job_role": squash_upper(role)})


def resolve_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """A clean text -> occupation code lookup from conflicting earlier codings, with rejections.

    Numeric codes beat 'uncodeable'; the longest numeric code wins; rivals of
    equal longest length make the key ambiguous; NULL titles are rejected.
    All steps are grouped aggregations over the distinct (key, code) pairs.
    """
    j = job_key(table(spark, root, "job_codes"), "job_title", "job_role")
    code = F.when(F.col("occupation_code").rlike(r"^[0-9]+$"), F.col("occupation_code")).otherwise("uncodeable")
    pairs = j.select("job_title", "job_role", code.alias("code")).distinct()
    numeric = pairs.where(F.col("code") != "uncodeable")
    longest = numeric.groupBy("job_title", "job_role").agg(F.max(F.length("code")).alias("__len"))
    best = (
        null_safe_join(numeric, longest, null_safe_on=["job_title", "job_role"], how="inner")
        .where(F.length("code") == F.col("__len"))
        .groupBy("job_title", "job_role")
        .agg(F.count(F.lit(1)).alias("__k"), F.min("code").alias("__code"))
    )
    keys = pairs.select("job_title", "job_role").distinct()
    k = keys.join(best, [keys["job_title"].eqNullSafe(best["job_title"]), keys["job_role"].eqNullSafe(best["job_role"])], "left")
    k = k.select(keys["job_title"], keys["job_role"], "__k", "__code")
    null_title = F.col("job_title").isNull()
    status = F.when(null_title | (F.col("__k") > 1), "rejected").otherwise("resolved")
    reason = F.when(null_title, "null_title").when(F.col("__k") > 1, "ambiguous")
    out_code = F.when(null_title | (F.col("__k") > 1), F.lit(None)).otherwise(F.coalesce("__code", F.lit("uncodeable")))
    return k.select("job_title", "job_role", out_code.alias("occupation_code"), status.alias("status"), reason.alias("reason"))


def memoised_job_coding(spark: SparkSession, root: str) -> DataFrame:
    """Distinct job texts not yet in the coding lookup, with how many visits carry them."""
    v = job_key(table(spark, root, "visits"), "work_main_job_title", "work_main_job_role")
    counts = v.where(F.col("job_title").isNotNull()).groupBy("job_title", "job_role").agg(
        F.count(F.lit(1)).alias("n_visits")
    )
    known = job_key(table(spark, root, "job_codes"), "job_title", "job_role").select(
        F.col("job_title").alias("__t"), F.col("job_role").alias("__r")
    ).distinct()
    cond = counts["job_title"].eqNullSafe(known["__t"]) & counts["job_role"].eqNullSafe(known["__r"])
    return counts.join(known, cond, "left_anti")


# Roles named in job text, by tier (tier 1 hides tier 2).
ROLE_RULES = (
    ("doctor", r"\bDOCTOR|\bGP\b|SURGEON|PHYSICIAN|CONSULTANT|REGISTRAR", 1),
    ("nurse", r"NURSE|MIDWIFE", 1),
    ("paramedic", r"PARAMEDIC|AMBULANCE", 1),
    ("pharmacist", r"PHARMACIST", 1),
    ("dentist", r"DENTIST|DENTAL", 1),
    ("therapist", r"PHYSIO|THERAPIST|RADIOGRAPHER", 1),
    ("care_worker", r"CARE WORKER|CARER|CARE ASSISTANT|SUPPORT WORKER|HEALTH ?CARE ASSISTANT", 1),
    ("admin", r"RECEPTION|ADMIN|SECRETARY|CLERK", 2),
    ("ancillary", r"PORTER|CLEANER|DOMESTIC|CATERING", 2),
)
# Health-care settings; the last matching one wins.
HEALTH_AREAS = (
    ("primary_care", r"\bGP\b|SURGERY|PRACTICE|CLINIC|HEALTH CENTRE"),
    ("hospital", r"HOSPITAL|\bWARD\b|A ?& ?E|NHS TRUST"),
    ("dental", r"DENTAL|DENTIST"),
    ("pharmacy", r"PHARMACY|PHARMACIST|CHEMIST"),
)
# Social-care settings, used only when no health setting matched.
SOCIAL_CARE_AREAS = (
    ("care_home", r"CARE HOME|NURSING HOME|RESIDENTIAL"),
    ("domiciliary", r"HOME CARE|DOMICILIARY|COMMUNITY CARE"),
)
HEALTH_ROLES = ("doctor", "nurse", "paramedic", "pharmacist", "dentist", "therapist")


def _last_match(text, rules) -> F.Column:
    out = F.lit(None).cast("string")
    for label, p in rules:
        out = F.when(text.rlike(p), F.lit(label)).otherwise(out)
    return out


def _first_match(text, rules) -> F.Column:
    out = None
    for label, p in rules:
        out = F.when(text.rlike(p), F.lit(label)) if out is None else out.when(text.rlike(p), F.lit(label))
    return out


def _occupation_struct(text) -> F.Column:
    roles = classify.labels_by_priority(text, ROLE_RULES)
    health = _last_match(text, HEALTH_AREAS)
    social = F.when(health.isNull(), _first_match(text, SOCIAL_CARE_AREAS))
    return F.struct(roles.alias("roles"), health.alias("health_area"), social.alias("social_care_area"))


def classify_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Roles, health and social-care settings, care-home work and patient-facing category per visit.

    Text is classified once per distinct job text and joined back; the
    patient-facing category then combines the classes with the direct
    contact answer.
    """
    v = visits_once(spark, root).select("visit_id", "work_main_job_title", "work_main_job_role", "work_direct_contact")
    v = classify.classify_distinct(v, job_text("work_main_job_title", "work_main_job_role"), "__occ", _occupation_struct)
    roles = F.coalesce(F.col("__occ.roles"), F.array().cast("array<string>"))
    health_role = F.arrays_overlap(roles, F.array(*[F.lit(r) for r in HEALTH_ROLES])) | F.col("__occ.health_area").isNotNull()
    social = F.array_contains(roles, "care_worker") | F.col("__occ.social_care_area").isNotNull()
    facing = F.col("work_direct_contact") == "Yes"
    category = (
        F.when(health_role & facing, "health_patient_facing")
        .when(health_role, "health_not_patient_facing")
        .when(social & facing, "social_care_client_facing")
        .when(social, "social_care_not_client_facing")
        .otherwise("other")
    )
    return v.select(
        "visit_id",
        F.col("__occ.roles").alias("roles"),
        F.col("__occ.health_area").alias("health_area"),
        F.col("__occ.social_care_area").alias("social_care_area"),
        F.coalesce(F.col("__occ.social_care_area") == "care_home", F.lit(False)).alias("works_care_home"),
        category.alias("patient_facing"),
    )


# Text patterns behind the work-status overrides.
RECLASSIFY_PATTERNS = {
    "home_working": r"WORK(ING)? FROM HOME|\bWFH\b|HOME ?WORKING|REMOTE",
    "self_employed": r"SELF ?EMPLOYED|FREELANCE|CONTRACTOR|OWN BUSINESS",
    "student": r"STUDENT|STUDYING|IN EDUCATION|CHILDCARE",
    "retired": r"RETIRED|PENSIONER",
    "not_working": r"UNEMPLOYED|NOT WORKING|JOB ?SEEKER|BETWEEN JOBS|LOOKING FOR WORK",
    "furloughed": r"FURLOUGH",
}
NOT_WORKING_STATUS = "Not working (unemployed, retired, long-term sick etc.)"
FURLOUGHED_STATUS = "Furloughed (temporarily not working)"


def reclassify_work_by_text(spark: SparkSession, root: str) -> DataFrame:
    """Work status and location corrected from job text and age by ordered overrides.

    Pattern hits are computed once; overrides apply in order (home working,
    self-employed, student or childcare, retired, not working, furloughed,
    location not applicable), each seeing the earlier edits.  Ages 5-15 are
    students whatever the text.
    """
    v = visits_once(spark, root).select(
        "visit_id", "participant_id", "visit_datetime", "work_status", "work_main_job_title", "work_main_job_role"
    )
    p = table(spark, root, "participants").select("participant_id", "date_of_birth")
    v = v.join(p, "participant_id", "left").withColumn("age", D.age_exact("date_of_birth", "visit_datetime"))
    text = job_text("work_main_job_title", "work_main_job_role")
    v = v.withColumns({f"__{k}": text.rlike(p_) for k, p_ in RECLASSIFY_PATTERNS.items()})
    v = v.withColumns({"work_status_reclassified": F.col("work_status"), "work_location": F.lit(None).cast("string")})
    st, age = F.col("work_status_reclassified"), F.col("age")
    working = st.isin("Employed", "Self-employed")
    rules = [
        ("work_location", F.col("__home_working") & working, F.lit("Working from home")),
        ("work_status_reclassified", F.col("__self_employed") & (st == "Employed"), F.lit("Self-employed")),
        ("work_status_reclassified", F.col("__student") & (age < 25), F.lit("Student")),
        ("work_status_reclassified", F.col("__retired") | ((age >= 75) & st.isNull()), F.lit("Retired")),
        ("work_status_reclassified", F.col("__not_working") & (age >= 16), F.lit(NOT_WORKING_STATUS)),
        ("work_status_reclassified", F.col("__furloughed") & (age >= 16), F.lit(FURLOUGHED_STATUS)),
        ("work_status_reclassified", age.between(5, 15), F.lit("Student")),
        (
            "work_location",
            F.col("work_status_reclassified").isin("Retired", "Student", NOT_WORKING_STATUS, FURLOUGHED_STATUS),
            F.lit("Not applicable"),
        ),
    ]
    out = apply_rules(v, rules)
    return out.select("visit_id", "participant_id", "age", "work_status", "work_status_reclassified", "work_location")


#: Rules over job texts: see ``operators.terms.TermRule``.
JOB_TERM_RULES = {
    "home_working": TermRule([[["WFH"]], [["WORK"], ["FROM"], ["HOME"]]], ["HOMELESS"]),
    "retired": TermRule([[["RETIRED"]]], ["SEMI", "PARTIALLY"]),
    "childcare": TermRule([[["CHILDMINDER", "NURSERY", "PLAYGROUP", "CRECHE"]]], ["TEACH", "MANAGE", "ASSISTANT"]),
    "health_support": TermRule(
        [[["ASSISTANT", "RECEPTION", "ADMIN", "TRAINEE"], ["HEALTH", "HOSPITAL", "CLINIC", "DENTAL"]]],
        ["COUNCIL", "DISCHARGE", "BUSINESS"],
    ),
}


def match_terms(jobs: DataFrame, rules: Mapping[str, TermRule]) -> DataFrame:
    """Each of ``jobs(work_main_job_title, work_main_job_role)`` with each rule, and which part of it applies.

    A requirement must be met by the title or the role alone; a forbidden term counts in either.
    """
    columns = ["work_main_job_title", "work_main_job_role"]
    texts = jobs.select(F.explode(F.array(*(F.upper(c) for c in columns))).alias("text"))
    found = materialize(judge_texts(texts.where(F.col("text").isNotNull()).distinct(), rules))
    for c, other in zip(columns, columns[::-1], strict=True):
        own = found.select(F.col("text").alias(f"{c}_text"), F.struct("required", "forbidden").alias(f"{c}_found"))
        jobs = jobs.join(own, spread_nulls(F.upper(c), F.col(other)) == F.col(f"{c}_text"), "left")
    rows = jobs.select(*columns, *(f"{c}_found" for c in columns), F.explode(F.array(*map(F.lit, rules))).alias("rule"))

    def applies(part: str) -> F.Column:
        title, role = (F.coalesce(F.array_contains(F.col(f"{c}_found.{part}"), F.col("rule")), F.lit(False)) for c in columns)
        return (title | role).alias(part)

    judged = rows.select(*columns, "rule", applies("required"), applies("forbidden"))
    return judged.withColumn("matched", F.col("required") & ~F.col("forbidden"))


def match_include_exclude(spark: SparkSession, root: str) -> DataFrame:
    """Which distinct job texts meet the rules of required and forbidden terms."""
    jobs = table(spark, root, "visits").select("work_main_job_title", "work_main_job_role").distinct()
    return match_terms(jobs, JOB_TERM_RULES)
