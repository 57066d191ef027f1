"""Laws and bounds of jobs whose output is random or not fixed row by row."""

import math

import duckdb
from pyspark.sql import functions as F

from panelkit.functions import text as X
from panelkit.plans import cleaning, reports, weights
from panelkit.plans.tables import households_with_area


def test_repaired_barcodes_are_fixed_points(spark, sf001):
    rep = cleaning.repair_barcodes(spark, sf001)
    again = rep.select(
        X.repair_barcode("swab_sample_barcode", X.SWAB_PREFIXES).alias("s2"),
        X.repair_barcode("blood_sample_barcode", X.BLOOD_PREFIXES).alias("b2"),
        "swab_sample_barcode",
        "blood_sample_barcode",
    )
    assert again.where(~F.col("s2").eqNullSafe(F.col("swab_sample_barcode"))).count() == 0
    assert again.where(~F.col("b2").eqNullSafe(F.col("blood_sample_barcode"))).count() == 0


def test_clean_job_text_is_idempotent(spark, sf001):
    c = cleaning.clean_job_text(spark, sf001)
    twice = c.select("clean_text", X.clean_free_text("clean_text").alias("again"))
    assert twice.where(~F.col("again").eqNullSafe(F.col("clean_text"))).count() == 0


def test_postcode_ignores_case_and_spacing(spark):
    # Made-up postcodes in several spellings.
    df = spark.createDataFrame([("sw1a 1aa",), ("SW1A1AA",), (" s w1a-1aa ",), ("AB1",), (None,)], "p string")
    out = [r[0] for r in df.select(X.normalise_postcode("p")).collect()]
    assert out == ["SW1A1AA", "SW1A1AA", "SW1A1AA", None, None]


def test_review_sample_counts_are_exact(spark, sf001):
    s = reports.review_sample(spark, sf001)
    sizes = dict(
        duckdb.sql(
            f"""SELECT work_sector, count(*) FROM (SELECT visit_id, min(work_sector) AS work_sector FROM
                (SELECT DISTINCT * EXCLUDE (source_file) FROM read_parquet('{sf001}/visits.parquet')) GROUP BY 1)
                GROUP BY 1"""
        ).fetchall()
    )
    got = {r[0]: r[1] for r in s.groupBy("work_sector").count().collect()}
    assert got == {k: min(20, n) for k, n in sizes.items()}
    assert s.select("visit_id").distinct().count() == s.count()
    assert s.where(F.col("review_decision") != 0).count() == 0
    again = reports.review_sample(spark, sf001)
    assert sorted(r[0] for r in again.select("visit_id").collect()) == sorted(r[0] for r in s.select("visit_id").collect())


def test_weighted_sample_draws_one_per_area_within_bound(spark, sf001):
    s = weights.weighted_sample(spark, sf001)
    f = households_with_area(spark, sf001).where(F.col("previous_design_weight") > 0).select(
        "household_id", F.col("area_survey_area_code").alias("survey_area_code"), "previous_design_weight"
    )
    assert s.count() == f.select("survey_area_code").distinct().count()
    assert s.select("survey_area_code").distinct().count() == s.count()
    rows = f.collect()
    by_area = {}
    for r in rows:
        by_area.setdefault(r.survey_area_code, []).append((r.household_id, r.previous_design_weight))
    drawn = {r.survey_area_code: r.household_id for r in s.collect()}
    S = E = V = 0.0
    for area, hs in by_area.items():
        tot = sum(w for _, w in hs)
        ps = {h: w / tot for h, w in hs}
        S += ps[drawn[area]]
        E += sum(q * q for q in ps.values())
        V += sum(q**3 for q in ps.values()) - sum(q * q for q in ps.values()) ** 2
    assert abs(S - E) <= 4 * math.sqrt(V) + 1e-9


def test_scaled_weights_sum_to_population(spark, sf001):
    s = weights.scale_weights(spark, sf001)
    pops = {
        r[0]: r[1]
        for r in duckdb.sql(
            f"SELECT survey_area_code, sum(households_current) FROM read_parquet('{sf001}/areas.parquet') GROUP BY 1"
        ).fetchall()
    }
    for r in s.groupBy("survey_area_code").agg(F.sum("scaled_weight").alias("w")).collect():
        if r.w is not None:
            assert abs(float(r.w) - pops[r.survey_area_code]) <= 1e-9 * max(1.0, pops[r.survey_area_code])
