"""Digital questionnaire submissions delivered as JSON payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import parse_timestamp

# Answer codes that become columns of the flattened submission.
ANSWER_COLUMNS = (
    "think_had_covid", "symptom_fever", "symptom_cough", "work_status", "vaccine_doses", "work_main_job_title",
    "symptoms_selected", "contact_known_type",
)
SUBMITTED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def flatten(subs: DataFrame, answer_columns: Sequence[str] = ANSWER_COLUMNS, *, list_sep: str = ";"):
    """Flatten JSON payloads into wide rows; returns (rows, quarantined unparseable rows).

    Answers pair with codes by position.  A list value is joined with
    ``list_sep``.  Records with ``data.feedback_count > 0`` or ``flushed``
    true are skipped (an absent flag counts as false).
    """
    v = subs.withColumn("__v", F.try_parse_json("payload"))
    quarantined = v.where(F.col("__v").isNull()).drop("__v")
    ok = v.where(F.col("__v").isNotNull())

    def get(path, dtype):
        return F.try_variant_get(F.col("__v"), path, dtype)

    answers = get("$.data.answers", "array<variant>")
    codes = get("$.data.answer_codes", "array<variant>")
    pairs = F.transform(
        F.arrays_zip(answers.alias("a"), codes.alias("c")),
        lambda p: F.struct(
            F.try_variant_get(p["c"], "$.code", "string").alias("code"),
            F.coalesce(
                F.array_join(F.try_variant_get(p["a"], "$.value", "array<string>"), list_sep),
                F.try_variant_get(p["a"], "$.value", "string"),
            ).alias("value"),
        ),
    )
    ok = ok.withColumn("__pairs", pairs).where(
        ~(F.coalesce(get("$.data.feedback_count", "int"), F.lit(0)) > 0)
        & ~F.coalesce(get("$.flushed", "boolean"), F.lit(False))
    )
    def answer(code: str):
        hits = F.filter("__pairs", lambda p: p["code"] == F.lit(code))
        return F.try_element_at(hits, F.lit(1))["value"].alias(code)

    answer_cols = [answer(c) for c in answer_columns]
    rows = ok.select(
        "submission_id",
        "source_file",
        get("$.tx_id", "string").alias("tx_id"),
        get("$.visit_id", "string").alias("visit_id"),
        parse_timestamp(get("$.submitted_at", "string"), SUBMITTED_AT_FORMAT).alias("submitted_at"),
        get("$.survey_metadata.form_type", "string").alias("form_type"),
        get("$.survey_metadata.language", "string").alias("language"),
        *answer_cols,
    )
    return rows, quarantined
