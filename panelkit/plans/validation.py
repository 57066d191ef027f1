"""Validation jobs: the response rule suite, cross-field rules, trends and table comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import dates as D
from panelkit.operators import rules as R
from panelkit.operators import validate as V
from panelkit.operators.joins import spread_nulls
from panelkit.plans.labs import TARGET_COLUMNS, earliest_delivery
from panelkit.plans.tables import table

SWAB_BARCODE_FORMAT = r"^SW[B-E][0-9]{8}$"
MEMBER_AGE_COLUMNS = ("member_age_1", "member_age_2", "member_age_3", "member_age_4")
REJECTING_RULES = ("visit_id missing", "participant_id missing", "duplicate window_id")


def response_rules(df: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The response rule suite, with the duplicate-window flag joined in."""
    dup = (
        df.where(F.col("window_id").isNotNull())
        .groupBy("window_id")
        .agg(F.count_distinct("visit_id").alias("__nv"))
        .where(F.col("__nv") > 1)
        .select(F.col("window_id").alias("__window"), F.lit(True).alias("__dup_window"))
    )
    df = df.join(dup, spread_nulls(F.col("window_id"), F.col("visit_id")) == F.col("__window"), "left").drop("__window")
    ages = reduce(lambda a, b: a | b, [F.col(c) > 120 for c in MEMBER_AGE_COLUMNS])
    rules = [
        ("visit_id missing", F.col("visit_id").isNull()),
        ("participant_id missing", F.col("participant_id").isNull()),
        ("duplicate window_id", F.col("__dup_window")),
        ("visit_datetime missing", F.col("visit_datetime").isNull()),
        ("swab barcode format", ~F.col("swab_sample_barcode").rlike(SWAB_BARCODE_FORMAT)),
        ("version out of range", ~F.col("questionnaire_version").between(0, 4)),
        ("member age over 120", ages),
        ("completed before start", F.col("survey_completed_datetime") < F.col("form_start_datetime")),
    ]
    return df, rules


def _file_rows(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "visits").dropDuplicates(["visit_id", "source_file"])


def validate_rows(df: DataFrame) -> DataFrame:
    df, rules = response_rules(df)
    out = V.annotate_failures(df, rules, "errors")
    bad = F.arrays_overlap(F.col("errors"), F.array(*[F.lit(m) for m in REJECTING_RULES]))
    return out.withColumn("valid", ~bad).drop("__dup_window")


def validate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every failed rule per delivered row; only missing keys and duplicate windows reject."""
    return validate_rows(_file_rows(spark, root)).select("visit_id", "source_file", "errors", "valid")


def failure_trend(spark: SparkSession, root: str, *, previous_before: str = "2022-01-01") -> DataFrame:
    """Failures per rule now and in the previous run (files dated before a cut-off)."""
    rows = _file_rows(spark, root)
    prev = rows.where(D.file_date("source_file") < F.lit(previous_before).cast("timestamp_ntz"))
    priority = {"duplicate window_id": 1, "participant_id missing": 2}
    now = V.rule_counts(validate_rows(rows), "errors", priority).withColumnRenamed("n", "failures_now")
    before = V.rule_counts(validate_rows(prev), "errors", priority).select("rule", F.col("n").alias("failures_previous"))
    out = now.join(before, "rule", "full_outer")
    prio = F.when(F.col("rule") == "duplicate window_id", 1).when(F.col("rule") == "participant_id missing", 2).otherwise(9999)
    return out.select(
        "rule",
        F.coalesce("failures_now", F.lit(0)).cast("long").alias("failures_now"),
        F.coalesce("failures_previous", F.lit(0)).cast("long").alias("failures_previous"),
        prio.cast("int").alias("priority"),
    )


def cross_field_checks(spark: SparkSession, root: str, *, late_days: int = 2) -> DataFrame:
    """Conditional rules across fields, as an ordered list of failed messages per visit.

    Each collapsed delivery keeps the file date of its earliest copy.  The
    participant's first visit is found with a grouped minimum, not a window.
    """
    v = earliest_delivery(table(spark, root, "visits"))
    first = (
        v.where(F.col("visit_datetime").isNotNull())
        .groupBy("participant_id")
        .agg(F.min(F.struct("visit_datetime", "visit_id")).alias("__first"))
    )
    v = v.join(first, "participant_id", "left")
    is_first = F.when(
        F.col("visit_datetime").isNotNull(),
        (F.col("visit_datetime") == F.col("__first.visit_datetime")) & (F.col("visit_id") == F.col("__first.visit_id")),
    )
    rules = [
        ("date without event", (F.col("think_had_covid") == "No") & F.col("think_had_covid_date").isNotNull()),
        ("first visit unanswered", is_first & F.col("work_status").isNull()),
        (
            "late barcode-less visit",
            F.col("swab_sample_barcode").isNull()
            & F.col("blood_sample_barcode").isNull()
            & (F.col("visit_datetime") > F.col("file_date") + F.make_dt_interval(F.lit(late_days))),
        ),
    ]
    return V.annotate_failures(v, rules, "errors").select("visit_id", "errors")


def table_diff(
    base: DataFrame, new: DataFrame, id_column: str, columns: Sequence[str], *, samples: int = 5
) -> DataFrame:
    """Per column: rows that differ NULL-safely, those with a base value, and sample ids.

    Sample ids are the smallest differing ids.  The top-k uses a ranking
    window with a limit, which Spark evaluates partially before the shuffle,
    so a column with many differences never sends them all to one task.
    """
    n = new.select(id_column, *[F.col(c).alias(f"__new_{c}") for c in columns])
    j = base.select(id_column, *columns).join(n, id_column, "left")
    diffs = reduce(
        DataFrame.unionByName,
        [
            j.select(
                F.lit(c).alias("column_name"),
                F.col(id_column).alias("__id"),
                (~F.col(c).eqNullSafe(F.col(f"__new_{c}"))).alias("__d"),
                F.col(c).isNotNull().alias("__set"),
            )
            for c in columns
        ],
    )
    counts = diffs.groupBy("column_name").agg(
        F.count_if("__d").alias("n_diff"), F.count_if(F.col("__d") & F.col("__set")).alias("n_diff_base_set")
    )
    w = Window.partitionBy("column_name").orderBy("__id")
    top = (
        diffs.where("__d")
        .withColumn("__r", F.row_number().over(w))
        .where(F.col("__r") <= samples)
        .groupBy("column_name")
        .agg(F.array_sort(F.collect_list("__id")).alias("sample_ids"))
    )
    out = counts.join(top, "column_name", "left")
    empty = F.array().cast(f"array<{dict(base.dtypes)[id_column]}>")
    return out.select("column_name", "n_diff", "n_diff_base_set", F.coalesce("sample_ids", empty).alias("sample_ids"))


def expected_change_rate(
    base: DataFrame,
    compare: DataFrame,
    id_column: str,
    column: str,
    predicates: Mapping[str, Column],
) -> DataFrame:
    """For each named predicate over ``old`` and ``new``: 100 x changed rows satisfying it / changed rows.

    Predicates refer to the columns ``old`` and ``new``.  Changed rows have
    both values non-NULL and different.  The rate is NULL when none changed.
    """
    j = base.select(id_column, F.col(column).alias("old")).join(
        compare.select(id_column, F.col(column).alias("new")), id_column, "inner"
    )
    changed = F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))
    aggs = [F.count_if(changed).alias("__changed")] + [
        F.count_if(changed & F.coalesce(p, F.lit(False))).alias(f"__p{i}") for i, p in enumerate(predicates.values())
    ]
    row = j.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("predicate"), F.col(f"__p{i}").alias("__hit"))
                for i, name in enumerate(predicates)
            ]
        )
    )
    out = row.select(F.col("__changed").alias("changed_rows"), stacked.alias("__s"))
    return out.select(
        "__s.predicate",
        "changed_rows",
        F.when(F.col("changed_rows") > 0, 100.0 * F.col("__s.__hit") / F.col("changed_rows")).alias("rate"),
    )


#: The rules that a new rule table starts with, in the columns of ``operators.rules.RULES``.
CELL_RULES = (
    ("status given", "visit_status", "given", None, None, None, None, None),
    ("blood format", "blood_sample_barcode", "matches", "^BL[D-G][0-9]{8}\\z", None, None, None, None),
    ("swab prefix", "swab_sample_barcode", "matches", "^SW", None, None, None, None),
    ("main vaccine", "vaccine_type_1", "one of", None, ["Pfizer", "AstraZeneca", "Moderna"], None, None, None),
    ("age range", "member_age_1", "number between", None, None, "2", "105", None),
    ("illness date", "think_had_covid_date", "date between", None, None, "2019-11-17", None, "visit_datetime"),
)


def column_checks(spark: SparkSession, root: str, rules: DataFrame | None = None) -> DataFrame:
    """The cells of the delivered responses that break a rule of the given table, or of ``CELL_RULES``."""
    if rules is None:
        rules = spark.createDataFrame(CELL_RULES, R.RULES)
    return R.failing_cells(_file_rows(spark, root), rules, ["visit_id", "source_file"])


SELECTED_ERRORS = ("result missing", "test date missing")


def judge_swab_results(results: DataFrame) -> DataFrame:
    """Distinct swab results with what is wrong with them, and whether any or all of the selected errors apply."""
    result = F.lower(F.trim("result"))
    targets = [F.coalesce(F.col(c), F.lit(0.0)) for c in TARGET_COLUMNS]
    found = reduce(lambda a, b: a | b, [(t > 0) & ~F.isnan(t) for t in targets])
    rules = [
        ("result missing", ~F.coalesce(result.isin("negative", "positive", "void"), F.lit(False))),
        ("test date missing", F.col("pcr_datetime").isNull()),
        ("positive without target", (result == "positive") & ~found),
        ("void without reason", (result == "void") & F.col("void_reason").isNull()),
    ]
    out = V.annotate_failures(results.distinct(), rules)
    selected = F.size(F.array_intersect("errors", F.array(*map(F.lit, SELECTED_ERRORS))))
    return out.withColumns({"valid_any": selected == 0, "valid_all": selected < len(SELECTED_ERRORS)})


def split_valid(spark: SparkSession, root: str) -> DataFrame:
    """Swab results with their errors; those with a selected error are not valid, others are warnings."""
    return judge_swab_results(table(spark, root, "swab_results"))
