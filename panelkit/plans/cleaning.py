"""Row-level cleaning jobs: barcodes, postcodes, free text, multi-selects, dates, statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import dates as D
from panelkit.functions import predicates as P
from panelkit.functions import text as X
from panelkit.operators import reports as R
from panelkit.operators import reshape
from panelkit.plans.tables import table, visits_once

SYMPTOM_COLUMNS = ("symptom_fever", "symptom_cough", "symptom_fatigue", "symptom_loss_of_taste", "symptom_headache")

# Options of the symptom multi-select question and their flag columns.
SYMPTOM_OPTIONS = {
    "Fever": "sel_fever",
    "Cough": "sel_cough",
    "Fatigue": "sel_fatigue",
    "Loss of taste": "sel_loss_of_taste",
    "Headache": "sel_headache",
    "Sore throat": "sel_sore_throat",
    "None of these": "sel_none_of_these",
}
NONE_OF_THESE = "None of these"


def _visit_file_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (visit_id, source_file); such rows are exact copies."""
    return table(spark, root, "visits").dropDuplicates(["visit_id", "source_file"])


def repair_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Repair raw swab and blood barcodes and flag the ones that changed."""
    v = _visit_file_rows(spark, root)
    swab = X.repair_barcode("swab_sample_barcode", X.SWAB_PREFIXES)
    blood = X.repair_barcode("blood_sample_barcode", X.BLOOD_PREFIXES)
    return v.select(
        "visit_id",
        "source_file",
        swab.alias("swab_sample_barcode"),
        X.edited_flag("swab_sample_barcode", swab).alias("swab_barcode_edited"),
        blood.alias("blood_sample_barcode"),
        X.edited_flag("blood_sample_barcode", blood).alias("blood_barcode_edited"),
    )


def normalise_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width household postcodes and their outward part."""
    hh = table(spark, root, "households")
    return hh.select(
        "household_id",
        X.normalise_postcode("postcode").alias("postcode_clean"),
        X.postcode_outward("postcode").alias("postcode_outward"),
    )


def clean_job_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw job title or role with its cleaned form."""
    v = table(spark, root, "visits")
    raw = (
        v.select(F.col("work_main_job_title").alias("raw_text"))
        .union(v.select(F.col("work_main_job_role").alias("raw_text")))
        .where(F.col("raw_text").isNotNull())
        .distinct()
    )
    return raw.select("raw_text", X.clean_free_text("raw_text").alias("clean_text"))


def multiselect_to_flags(spark: SparkSession, root: str) -> DataFrame:
    """One Yes/NULL column per known option of the symptom multi-select."""
    v = _visit_file_rows(spark, root)
    flags = reshape.multiselect_to_flags(v, "symptoms_selected", SYMPTOM_OPTIONS, sep=";")
    return flags.select("visit_id", "source_file", *SYMPTOM_OPTIONS.values())


def any_symptom(spark: SparkSession, root: str) -> DataFrame:
    """Whether a visit reported any symptom, and how many of the five listed were Yes."""
    v = _visit_file_rows(spark, root)
    pieces = F.filter(
        F.transform(F.split(F.col("symptoms_selected"), ";"), lambda s: F.trim(s)), lambda s: s != ""
    )
    other_option = F.coalesce(F.exists(pieces, lambda s: s != NONE_OF_THESE), F.lit(False))
    any_yes = P.any_equal(SYMPTOM_COLUMNS, "Yes") | other_option
    answered = P.any_not_null([*SYMPTOM_COLUMNS, "symptoms_selected"])
    return v.select(
        "visit_id",
        "source_file",
        P.count_equal(SYMPTOM_COLUMNS, "Yes").alias("symptom_count"),
        F.when(any_yes, "Yes").when(answered, "No").alias("any_symptom"),
    )


# Earliest plausible date of each reported date column.
EARLIEST_DATES = {
    "think_had_covid_date": "2020-01-01",
    "contact_known_date": "2020-01-01",
    "vaccine_date_1": "2020-12-01",
    "vaccine_date_2": "2020-12-01",
    "vaccine_date_3": "2020-12-01",
}


def null_implausible_dates(spark: SparkSession, root: str) -> DataFrame:
    """Null reported dates not strictly between their column's minimum and the visit."""
    v = visits_once(spark, root)
    visit = F.col("visit_datetime")
    cols = [
        F.when((F.col(c) > F.lit(m).cast("timestamp_ntz")) & (F.col(c) < visit), F.col(c)).alias(c)
        for c, m in EARLIEST_DATES.items()
    ]
    return v.select("visit_id", *cols)


def repair_typo_date(d, v, minimum: str = "2020-01-01", early_year: int = 2019, early_month: int = 8):
    """Correct a typed date that is after the visit or before the earliest plausible date.

    Future dates try, in order: one month earlier; twelve months earlier (if
    that year is ``early_year + 1`` or later); the visit's year; ``early_year``
    for months from ``early_month``.  Too-early dates try: the visit's year;
    ``early_year`` for months from ``early_month``; one month later; and
    finally the year before the visit's when the year is after
    ``early_year``.  The first candidate on or before the visit wins.
    """
    d = F.col(d) if isinstance(d, str) else d
    v = F.col(v) if isinstance(v, str) else v
    m = F.lit(minimum).cast("timestamp_ntz")

    def first_ok(cands, fallback):
        out = None
        for cond, cand in cands:
            test = cond & (cand <= v)
            out = F.when(test, cand) if out is None else out.when(test, cand)
        return out.otherwise(fallback)

    future = first_ok(
        [
            (F.lit(True), D.add_months_clamped(d, -1)),
            (F.year(d) - 1 >= early_year + 1, D.add_months_clamped(d, -12)),
            (F.lit(True), D.with_year(d, F.year(v))),
            (F.month(d) >= early_month, D.with_year(d, early_year)),
        ],
        d,
    )
    early = first_ok(
        [
            (F.lit(True), D.with_year(d, F.year(v))),
            (F.month(d) >= early_month, D.with_year(d, early_year)),
            (F.lit(True), D.add_months_clamped(d, 1)),
        ],
        F.when(F.year(d) > early_year, D.with_year(d, F.year(v) - 1)).otherwise(d),
    )
    return F.when(d.isNull() | v.isNull(), d).when(d > v, future).when(d < m, early).otherwise(d)


def repair_date_typos(spark: SparkSession, root: str) -> DataFrame:
    """Correct typing errors in reported onset dates."""
    v = visits_once(spark, root)
    return v.select("visit_id", repair_typo_date("think_had_covid_date", "visit_datetime").alias("think_had_covid_date"))


def form_status(completed, flushed) -> F.Column:
    c = F.col(completed) if isinstance(completed, str) else completed
    f = F.col(flushed) if isinstance(flushed, str) else flushed
    return (
        F.when(c.isNotNull(), "Completed")
        .when(F.coalesce(f, F.lit(False)), "Partially Completed")
        .otherwise("Not Completed")
    )


def window_status(start, end, as_of: str) -> F.Column:
    """'New' before the window, 'Open' inside it (inclusive), 'Closed' after."""
    s, e = F.col(start), F.col(end)
    t = F.lit(as_of).cast("timestamp_ntz")
    return F.when(s.isNull() | e.isNull(), F.lit(None)).when(t < s, "New").when(t <= e, "Open").otherwise("Closed")


def response_status(spark: SparkSession, root: str, *, as_of: str = "2022-09-01 00:00:00") -> DataFrame:
    """Form status and response-window status of each digital visit at a fixed time."""
    v = visits_once(spark, root).where(F.col("questionnaire_version").isin(3, 4))
    return v.select(
        "visit_id",
        form_status("survey_completed_datetime", "survey_flushed").alias("form_status"),
        window_status("window_start", "window_end", as_of).alias("window_status"),
    )


def count_option(spark: SparkSession, root: str, *, columns=("work_status", "think_had_covid")) -> DataFrame:
    """Occurrences of each value (NULL included) of the chosen answers, over all rows."""
    return R.count_options(table(spark, root, "visits"), columns)


def grouped_summary(spark: SparkSession, root: str) -> DataFrame:
    """Visits, participants, latest visit and mean dose count per version and status."""
    return R.grouped_summary(
        table(spark, root, "visits"),
        ["questionnaire_version", "visit_status"],
        [
            ("count", "*", "n_rows"),
            ("count_distinct", "participant_id", "n_participants"),
            ("max", "visit_datetime", "last_visit"),
            ("mean", "vaccine_doses", "mean_doses"),
        ],
    )


def collapse_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct visits row with the number of identical copies."""
    return R.collapse_duplicates(table(spark, root, "visits"))


def uniqueness_checks(spark: SparkSession, root: str) -> DataFrame:
    """Visit ids on two or more delivered rows, with row and file counts."""
    v = table(spark, root, "visits")
    return (
        v.groupBy("visit_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files"))
        .where(F.col("n_rows") >= 2)
    )


def recent_samples_report(spark: SparkSession, root: str, *, days: int = 7) -> DataFrame:
    """Swab and blood samples of forms completed in the week before the latest delivered file."""
    raw = table(spark, root, "visits")
    latest = raw.select(F.max(D.file_date("source_file"))).scalar()
    v = visits_once(spark, root).where(F.col("survey_completed_datetime") > latest - F.expr(f"INTERVAL {days} DAYS"))
    swab = v.where(F.col("swab_sample_barcode").isNotNull()).select(
        F.lit("swab").alias("sample_type"), "visit_id", F.col("swab_sample_barcode").alias("barcode"),
        "survey_completed_datetime",
    )
    blood = v.where(F.col("blood_sample_barcode").isNotNull()).select(
        F.lit("blood").alias("sample_type"), "visit_id", F.col("blood_sample_barcode").alias("barcode"),
        "survey_completed_datetime",
    )
    return swab.unionByName(blood)


def symptom_indicators(visits: DataFrame) -> tuple[DataFrame, list[str]]:
    """Each delivered response with one Yes/No column for every symptom option that occurs, and their names."""
    once = visits.select("visit_id", "source_file", "symptoms_selected").distinct()
    wide, names = reshape.array_to_indicators(once, "symptoms_selected", "selected")
    return wide.drop("symptoms_selected"), names


def array_to_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The cells of the table of symptom indicators."""
    wide, names = symptom_indicators(table(spark, root, "visits"))
    cells = [F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")) for n in names]
    kind = "array<struct<column_name:string,value:string>>"
    return wide.select("visit_id", "source_file", F.inline(F.array(*cells).cast(kind)))
