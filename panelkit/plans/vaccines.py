"""Vaccination self-reports: slots to rows, dose groups, plausibility, best report per dose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import panel as pk
from panelkit.operators import classify, reshape
from panelkit.panel import Panel
from panelkit.plans import demographics
from panelkit.plans.tables import households_with_area, table, visits_once
from panelkit.sources.storage import materialize

SLOT_STEMS = {"vaccine_type_": "vaccine_type", "vaccine_type_other_": "vaccine_type_other", "vaccine_date_": "vaccine_date"}
DOSE_GROUP_DAYS = 16


def vaccine_reports(visits: DataFrame) -> DataFrame:
    """One row per visit and numbered vaccination slot; all-NULL slots are kept."""
    slots = reshape.numbered_positions(visits.columns, "vaccine_date_")
    return reshape.unpivot_numbered(
        visits, ["visit_id", "participant_id", "visit_datetime", "vaccine_doses"], SLOT_STEMS, slots
    )


def unpivot_vaccine_reports(spark: SparkSession, root: str) -> DataFrame:
    """The numbered vaccination columns as one row per visit and slot."""
    r = vaccine_reports(visits_once(spark, root))
    return r.select(
        "visit_id", "participant_id", "visit_datetime", "vaccine_doses", F.col("slot").cast("int").alias("slot"),
        "vaccine_type", "vaccine_type_other", "vaccine_date",
    )


def dose_groups(reports: DataFrame, days: int = DOSE_GROUP_DAYS) -> DataFrame:
    """Fixed ``days``-day bins anchored at each participant's earliest reported date.

    ``dose_group`` is the dense rank of the bin.  The anchor is a grouped
    minimum and the rank is taken over the participant's distinct bins (at
    most one per ``days`` days of calendar), so no window holds a
    participant's reports.
    """
    dated = reports.where(F.col("vaccine_date").isNotNull())
    anchor = dated.groupBy("participant_id").agg(F.min(F.to_date("vaccine_date")).alias("__anchor"))
    d = dated.join(anchor, "participant_id").withColumn(
        "__bin", F.floor(F.datediff(F.to_date("vaccine_date"), F.col("__anchor")) / F.lit(days)).cast("long")
    )
    bins = d.select("participant_id", "__bin").distinct()
    bins = bins.withColumn("dose_group", F.dense_rank().over(Window.partitionBy("participant_id").orderBy("__bin")))
    return d.join(bins, ["participant_id", "__bin"]).drop("__anchor", "__bin")


def anchored_dose_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each dated vaccination report with its 16-day dose group."""
    g = dose_groups(vaccine_reports(visits_once(spark, root)))
    return g.select(
        "visit_id", F.col("slot").cast("int").alias("slot"), "participant_id", "vaccine_date",
        F.col("dose_group").cast("int").alias("dose_group"),
    )


DOSE_PANEL = Panel(("participant_id", "dose_group"), ("visit_datetime", "visit_id", "slot"))


def running_flags(groups: DataFrame, max_doses: int = 3) -> DataFrame:
    """``reached_three``: the greatest count so far is at least ``max_doses``.

    ``could_be_early``: the least count from here on is below it, or the
    greatest so far is below it, or there is no count yet.
    """
    out = pk.scan(
        groups,
        DOSE_PANEL,
        [pk.running_max("vaccine_doses", "__max_so_far"), pk.future_min("vaccine_doses", "__min_ahead")],
    )
    reached = F.coalesce(F.col("__max_so_far") >= max_doses, F.lit(False))
    early = (
        F.coalesce(F.col("__min_ahead") < max_doses, F.lit(False))
        | F.coalesce(F.col("__max_so_far") < max_doses, F.lit(False))
        | F.col("__max_so_far").isNull()
    )
    return out.withColumns({"reached_three": reached, "could_be_early": early}).drop("__max_so_far", "__min_ahead")


def running_dose_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Within each dose group, whether three doses were reached and whether a report could be early."""
    g = running_flags(materialize(dose_groups(vaccine_reports(_vaccination_visits(spark, root)))))
    return g.select("visit_id", F.col("slot").cast("int").alias("slot"), "reached_three", "could_be_early")


def drop_contradicted(reports: DataFrame, visits: DataFrame, *, min_doses: int = 3, max_gap_days: int = 331) -> DataFrame:
    """Drop reports of ``min_doses``+ doses contradicted by a strictly later visit, far from the visit.

    The later visits' smallest count is computed per distinct visit time
    with a panel scan (future minimum, shifted by one time), so equal
    visit times never contradict each other.
    """
    times = (
        visits.where(F.col("visit_datetime").isNotNull())
        .groupBy("participant_id", "visit_datetime")
        .agg(F.min("vaccine_doses").alias("__min_here"))
    )
    tp = Panel("participant_id", ("visit_datetime",))
    times = pk.scan(times, tp, [pk.future_min("__min_here", "__min_from_here")])
    times = pk.scan(times, tp, [pk.following_row("__min_from_here", "__min_later")])
    r = reports.where(F.col("vaccine_date").isNotNull() & F.col("visit_datetime").isNotNull())
    r = r.join(times.select("participant_id", "visit_datetime", "__min_later"), ["participant_id", "visit_datetime"], "left")
    gap = F.abs(F.datediff(F.to_date("vaccine_date"), F.to_date("visit_datetime")))
    drop = (F.col("vaccine_doses") >= min_doses) & (F.col("__min_later") < min_doses) & (gap > max_gap_days)
    return r.where(~F.coalesce(drop, F.lit(False))).drop("__min_later")


def drop_contradicted_dose_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vaccination reports left after dropping contradicted claims of three or more doses."""
    v = visits_once(spark, root)
    kept = drop_contradicted(vaccine_reports(v), v)
    return kept.select("visit_id", F.col("slot").cast("int").alias("slot"), "vaccine_date", "vaccine_doses")


KNOWN_PRODUCTS = ("Pfizer", "AstraZeneca", "Moderna", "Janssen", "Novavax", "Bivalent")


def _known(product) -> F.Column:
    return F.coalesce(product.isin(*KNOWN_PRODUCTS), F.lit(False))


def plausibility_rank(vtype, doses, reached, early) -> F.Column:
    """1 for a report that nothing speaks against, plus 1 for each of four doubts.

    The product is unknown; no dose is counted; three doses were reached, but
    this report counts fewer; three were reached, but another report of the
    same dose says that it could still be a first or second one.
    """
    n, r = F.coalesce(F.col(doses), F.lit(0)), F.coalesce(F.col(reached), F.lit(False))
    doubts = (~_known(F.col(vtype)), n < 1, r & (n < 3), r & F.coalesce(F.col(early), F.lit(False)))
    return sum((F.when(d, 1).otherwise(0) for d in doubts), F.lit(1))


def report_plausibility(spark: SparkSession, root: str) -> DataFrame:
    """Plausibility rank 1-5 of each dated vaccination report."""
    g = running_flags(materialize(dose_groups(vaccine_reports(_vaccination_visits(spark, root)))))
    return g.select(
        "visit_id", F.col("slot").cast("int").alias("slot"), "participant_id", "dose_group", "vaccine_type",
        "vaccine_doses", "reached_three", "could_be_early",
        plausibility_rank("vaccine_type", "vaccine_doses", "reached_three", "could_be_early").alias("plausibility"),
    )


# Days between two doses of a course, and from a course to a booster.
USUAL_GAPS = ((21, 84), (91, 365))
GAP_TOLERANCE_DAYS = 7


def gap_score(days, product, previous) -> F.Column:
    """1 (plausible) to 9: points for an unusual gap and for products that are unknown or differ.

    A usual gap, or none because there is no earlier dose, gives 0 points, one
    within a week of usual 2, a longer one 3, a shorter one 5.  One unknown
    product gives 2 points, two give 3, and two different known ones 1.
    """
    usual = [days.between(low, high) for low, high in USUAL_GAPS]
    near = [days.between(low - GAP_TOLERANCE_DAYS, high + GAP_TOLERANCE_DAYS) for low, high in USUAL_GAPS]
    gap = (
        F.when(days.isNull() | usual[0] | usual[1], 0).when(near[0] | near[1], 2).when(days > USUAL_GAPS[1][1], 3).otherwise(5)
    )
    first = days.isNull()
    products = (
        F.when(_known(product) & (first | (_known(previous) & (product == previous))), 0)
        .when(_known(product) & _known(previous), 1)
        .when(_known(product) | _known(previous) | first, 2)
        .otherwise(3)
    )
    return gap + products + 1


def interval_scores(reports: DataFrame) -> DataFrame:
    """Score each report of a dose group by its gap from the participant's previous dose.

    A dose is dated by the earliest report of its group.  A participant has at
    most one group per 16 days, so the window over doses stays small.
    """
    first = F.min(F.struct("vaccine_date", "visit_id", "slot", "vaccine_type"))
    doses = reports.groupBy("participant_id", "dose_group").agg(first.alias("__dose"))
    order = Window.partitionBy("participant_id").orderBy("dose_group")
    doses = doses.select("participant_id", "dose_group", F.lag("__dose").over(order).alias("__previous"))
    d = reports.join(doses, ["participant_id", "dose_group"])
    days = F.datediff(F.to_date("vaccine_date"), F.to_date("__previous.vaccine_date"))
    score = gap_score(days, F.col("vaccine_type"), F.col("__previous.vaccine_type"))
    return d.withColumn("interval_score", score).drop("__previous")


def interval_score(spark: SparkSession, root: str) -> DataFrame:
    """Plausibility score 1-9 of the gap between each reported dose and the one before it."""
    s = interval_scores(dose_groups(vaccine_reports(visits_once(spark, root))))
    return s.select("visit_id", F.col("slot").cast("int").alias("slot"), "participant_id", "vaccine_type", "interval_score")


ALLOWED_TYPES = KNOWN_PRODUCTS


def best_reports(ranked: DataFrame, allowed=ALLOWED_TYPES) -> DataFrame:
    """One report per (participant, dose group): best rank, allowed type, real date, earliest visit.

    A grouped minimum of a preference struct (partial aggregation) picks the
    row; a placeholder date is the first of a month.
    """
    pref = F.struct(
        F.col("plausibility").alias("rank"),
        (~F.coalesce(F.col("vaccine_type").isin(*allowed), F.lit(False))).alias("not_allowed"),
        (F.dayofmonth("vaccine_date") == 1).alias("placeholder"),
        F.col("visit_datetime").isNull().alias("undated"),
        F.col("visit_datetime"),
        F.col("visit_id"),
        F.col("slot"),
    )
    keep = ["visit_id", "slot", "visit_datetime", "vaccine_type", "vaccine_type_other", "vaccine_date", "vaccine_doses",
            "plausibility"]
    best = ranked.groupBy("participant_id", "dose_group").agg(F.min(F.struct(pref.alias("p"), *keep)).alias("__b"))
    return best.select("participant_id", "dose_group", *[F.col(f"__b.{c}").alias(c) for c in keep])


def _vaccination_visits(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated visits with the columns the dose jobs read, checkpointed once for their several branches."""
    v = visits_once(spark, root)
    cols = ["visit_id", "participant_id", "visit_datetime", "vaccine_doses"]
    cols += [c for c in v.columns if c.startswith("vaccine_type_") or c.startswith("vaccine_date_")]
    return materialize(v.select(*cols))


def best_dose_report(spark: SparkSession, root: str) -> DataFrame:
    """The best-supported vaccination report of each participant dose group."""
    v = _vaccination_visits(spark, root)
    g = running_flags(materialize(dose_groups(drop_contradicted(vaccine_reports(v), v))))
    g = g.withColumn("plausibility", plausibility_rank("vaccine_type", "vaccine_doses", "reached_three", "could_be_early"))
    return best_reports(g)


def dose_history(spark: SparkSession, root: str) -> DataFrame:
    """One scored row per dose: best report per dose group, numbered, with its interval score.

    Free-text product names are coded first for 'Other' answers.
    """
    v = _vaccination_visits(spark, root)
    reports = classify.code_product_text(vaccine_reports(v))
    g = running_flags(materialize(dose_groups(drop_contradicted(reports, v))))
    g = g.withColumn("plausibility", plausibility_rank("vaccine_type", "vaccine_doses", "reached_three", "could_be_early"))
    best = materialize(best_reports(g))
    numbered = pk.scan(best, Panel("participant_id", ("vaccine_date", "dose_group")), [pk.row_number("dose_number")])
    scored = interval_scores(numbered)
    return scored.select(
        "participant_id", "dose_number", "dose_group", "visit_id", "slot", "vaccine_date", "vaccine_type",
        "plausibility", "interval_score",
    )


def code_vaccine_text(spark: SparkSession, root: str) -> DataFrame:
    """Standard product labels for free-text product names given with an 'Other' answer."""
    r = vaccine_reports(visits_once(spark, root))
    coded = classify.code_product_text(r.where(F.col("vaccine_type") == "Other"))
    return coded.select(
        "visit_id", F.col("slot").cast("int").alias("slot"), "vaccine_type_other", "vaccine_date",
        F.col("vaccine_type").alias("vaccine_type_coded"),
    )


def dose_dates(visits: DataFrame) -> DataFrame:
    """The earliest date reported for each of a participant's dose groups."""
    dated = dose_groups(vaccine_reports(visits)).groupBy("participant_id", "dose_group")
    return dated.agg(F.min(F.to_date("vaccine_date")).alias("dose_date"))


def dose_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between a participant's consecutive dose groups, and since the first.

    Reports that arrive again change no earliest date, so copies need not be collapsed. A participant has at most one
    dose group per ``DOSE_GROUP_DAYS``, which bounds the window.
    """
    order = Window.partitionBy("participant_id").orderBy("dose_group")
    return dose_dates(table(spark, root, "visits")).select(
        "participant_id",
        F.col("dose_group").cast("int").alias("dose_group"),
        "dose_date",
        F.datediff("dose_date", F.lag("dose_date").over(order)).alias("gap_days"),
        F.datediff("dose_date", F.first("dose_date").over(order)).alias("days_since_first"),
    )


COVERED_DOSES = (1, 2, 3)


def vaccination_coverage(
    spark: SparkSession, root: str, *, first_month: str = "2020-12-01", last_month: str = "2023-03-01"
) -> DataFrame:
    """Share of the participants of each month, country and age band that have had one, two and three doses.

    Each participant becomes a row for each month of taking part. These are summed before anything is shuffled.
    """
    dates = dose_dates(table(spark, root, "visits")).groupBy("participant_id")
    dates = dates.agg(*(F.max(F.when(F.col("dose_group") == k, F.col("dose_date"))).alias(f"dose_{k}") for k in COVERED_DOSES))
    homes = households_with_area(spark, root, keep_unmatched=True)
    homes = homes.select("household_id", F.col("area_country_name").alias("country_name"), F.col("previous_design_weight").alias("weight"))
    bands = demographics.named_age_bands(spark, root).select("participant_id", "age_band")
    people = table(spark, root, "participants").join(homes, "household_id", "left").join(bands, "participant_id")
    months = F.expr(f"sequence(DATE'{first_month}', DATE'{last_month}', INTERVAL 1 MONTH)")
    people = people.join(dates, "participant_id", "left").withColumn("month_end", F.explode(F.transform(months, F.last_day)))
    left = F.to_date("withdrawal_datetime")
    people = people.where((F.to_date("enrolment_datetime") <= F.col("month_end")) & (left.isNull() | (left > F.col("month_end"))))
    had = {k: F.coalesce(F.col(f"dose_{k}") <= F.col("month_end"), F.lit(False)) for k in COVERED_DOSES}
    sums = people.groupBy("month_end", "country_name", "age_band").agg(
        F.count("*").alias("participants"),
        F.sum("weight").alias("weight"),
        *(F.count_if(h).alias(f"n_{k}") for k, h in had.items()),
        *(F.sum(F.when(h & F.col("weight").isNotNull(), F.col("weight")).otherwise(0.0)).alias(f"weight_{k}") for k, h in had.items()),
    )
    doses = F.array(
        *(F.struct(F.lit(k).alias("dose"), F.col(f"n_{k}").alias("vaccinated"), F.col(f"weight_{k}").alias("own")) for k in COVERED_DOSES)
    )
    rows = sums.select("month_end", "country_name", "age_band", "participants", "weight", F.inline(doses))
    return rows.select(
        "month_end",
        "country_name",
        "age_band",
        "dose",
        "participants",
        "vaccinated",
        (F.col("vaccinated") / F.col("participants")).alias("coverage"),
        F.try_divide("own", "weight").alias("weighted_coverage"),
    )
