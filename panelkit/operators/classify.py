"""Text classification by prioritised patterns, computed once per distinct text.

Free text repeats heavily, so classifiers run on the distinct texts and the
codes are joined back (a memo of earlier codings can be joined in the same
way, so only new texts are classified).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.joins import spread_nulls
from panelkit.functions.text import squash_upper


def labels_by_priority(text: Column, rules: Sequence[tuple[str, str, int]]) -> Column:
    """All labels whose pattern matches, from the highest-priority tier that has any.

    ``rules`` are (label, regex, tier) in rule order; tier 1 is highest.  NULL
    when nothing matches.
    """
    t = F.coalesce(text, F.lit(""))
    tiers = sorted({tier for _, _, tier in rules})
    per_tier = [
        F.array_compact(F.array(*[F.when(t.rlike(p), F.lit(label)) for label, p, tr in rules if tr == tier]))
        for tier in tiers
    ]
    return F.coalesce(*[F.when(F.size(a) > 0, a) for a in per_tier])


def single_label(labels: Column, *, tie_breaks: Sequence[tuple[str, Column]] = (), default: str | None = None) -> Column:
    """Reduce a label array to one: the first tie-break label present whose condition holds,
    else the only label, else ``default``."""
    out = None
    for label, cond in tie_breaks:
        test = F.coalesce(F.array_contains(labels, F.lit(label)), F.lit(False)) & cond
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    only = F.when(F.size(labels) == 1, F.get(labels, 0))
    fallback = F.coalesce(only, F.lit(default)) if default is not None else only
    return out.otherwise(fallback) if out is not None else fallback


def classify_distinct(df: DataFrame, text: Column, out: str, classifier) -> DataFrame:
    """Run ``classifier(Column) -> Column`` once per distinct text and join the result back."""
    keyed = df.withColumn("__text", text)
    distinct = keyed.select("__text").where(F.col("__text").isNotNull()).distinct()
    coded = distinct.withColumn(out, classifier(F.col("__text"))).withColumnRenamed("__text", "__coded")
    spread = spread_nulls(F.col("__text"), F.struct(*df.columns))
    return keyed.join(coded, spread == F.col("__coded"), "left").drop("__text", "__coded")


# Vaccine product names in free text, in rule order.  A label with a cut-off
# date is not used for reports dated on or after it.
PRODUCT_RULES = (
    ("Bivalent", r"BIVALENT|OMICRON|BA\.?[145]", None),
    ("Pfizer", r"PFI[ZS]|BIONTECH|COMIRNATY|BNT", None),
    ("AstraZeneca", r"ASTRA|ZENECA|OXFORD|VAXZEVRIA|COVISHIELD|\bAZ\b", None),
    ("Moderna", r"MODERNA|SPIKEVAX", None),
    ("Janssen", r"JANSSEN|JOHNSON|J ?& ?J|JCOVDEN", None),
    ("Novavax", r"NOVAVAX|NUVAXOVID", None),
    ("Valneva", r"VALNEVA", "2022-06-01"),
    ("Sinovac", r"SINOVAC|CORONAVAC", None),
    ("Sinopharm", r"SINOPHARM|BBIBP", None),
    ("Sputnik", r"SPUTNIK|GAM COVID", None),
    ("Covaxin", r"COVAXIN", None),
)


def code_product_text(
    reports: DataFrame,
    *,
    text_column: str = "vaccine_type_other",
    type_column: str = "vaccine_type",
    date_column: str = "visit_datetime",
    other_value: str = "Other",
    rules=PRODUCT_RULES,
) -> DataFrame:
    """Replace an 'Other' product answer by the product named in its free text.

    Each distinct text is matched once against every rule; per report, labels
    whose cut-off is on or before the report date are dropped and the first
    remaining hit wins.  Reports without a hit keep their answer.
    """
    def hits(t: Column) -> Column:
        return F.array_compact(
            F.array(
                *[
                    F.when(t.rlike(p), F.struct(F.lit(label).alias("label"), F.lit(cut).cast("date").alias("until")))
                    for label, p, cut in rules
                ]
            )
        )

    is_other = F.col(type_column) == other_value
    d = classify_distinct(reports, F.when(is_other, squash_upper(text_column)), "__hits", hits)
    valid = F.filter("__hits", lambda h: h["until"].isNull() | (F.to_date(F.col(date_column)) < h["until"]))
    first = F.try_element_at(valid, F.lit(1))["label"]
    coded = F.when(is_other & first.isNotNull(), first).otherwise(F.col(type_column))
    return d.withColumn(type_column, coded).drop("__hits")
