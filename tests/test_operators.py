"""Operators on small rows built by the tests, including odd rows."""

from pyspark.sql import functions as F

from panelkit.operators import impute, joins, reshape, validate


def test_cell_patches_compare_and_set(spark):
    # Made-up rows and patches: a match, a stale old value, an unknown column, an unknown id,
    # a failing cast, a repeated identical patch, a stale patch beside a matching one and two that match one cell.
    data = spark.createDataFrame(
        [("1", "a", 5, None), ("2", "b", 7, "x"), ("3", "c", None, "y")], "id string, s string, n int, t string"
    )
    patches = spark.createDataFrame(
        [
            ("id", "1", "d", "s", "a", "A"),
            ("id", "1", "d", "s", "stale", "B"),
            ("id", "1", "d", "n", "5", "not a number"),
            ("id", "2", "d", "s", "zzz", "B"),
            ("id", "2", "d", "nope", "b", "B"),
            ("id", "9", "d", "s", "a", "Z"),
            ("id", "3", "d", "n", None, "11"),
            ("id", "3", "d", "n", None, "11"),
            ("id", "2", "d", "t", "x", "p"),
            ("id", "2", "d", "t", "x", "q"),
            ("id", "1", "other", "t", None, "ignored"),
        ],
        "id_column_name string, id string, dataset_name string, target_column_name string, old_value string, "
        "new_value string",
    )
    out = joins.apply_cell_patches(data, patches, id_column="id", dataset_name="d")
    got = {r["id"]: (r["s"], r["n"], r["t"]) for r in out.collect()}
    assert got == {"1": ("A", None, None), "2": ("b", 7, "q"), "3": ("c", 11, "y")}


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(1, None, "l1"), (2, "b", "l2")], "num int, letter string, side_l string")
    right = spark.createDataFrame([(1, None, "r1"), (2, "c", "r2")], "num int, letter string, side_r string")
    out = joins.null_safe_join(left, right, null_safe_on=["letter"], on=["num"], how="full_outer")
    got = sorted((r.num, r.letter, r.side_l, r.side_r) for r in out.collect())
    assert got == [(1, None, "l1", "r1"), (2, "b", "l2", None), (2, "c", None, "r2")]


def test_impute_mode_leaves_ties_open(spark):
    df = spark.createDataFrame(
        [("g1", "x"), ("g1", "x"), ("g1", "y"), ("g1", None), ("g2", "x"), ("g2", "y"), ("g2", None), ("g3", None)],
        "g string, v string",
    )
    out = impute.impute_mode(df, "v", ["g"])
    got = [(r.g, r.v) for r in out.collect()]
    assert got.count(("g1", "x")) == 3
    assert ("g2", None) in got and ("g3", None) in got


def test_donor_quotas_follow_pool_shares(spark):
    # Made-up pool: 6 donors in one profile (4 x, 2 y) and 9 recipients.
    rows = [(f"d{i}", "p", "x" if i < 4 else "y") for i in range(6)] + [(f"r{i}", "p", None) for i in range(9)]
    df = spark.createDataFrame(rows, "uid string, grp string, v string")
    out = impute.impute_nearest_donor(df, "v", ["grp"], key="uid", seed=1)
    got = {r.v: r.n for r in out.where(F.col("uid").startswith("r")).groupBy("v").agg(F.count("*").alias("n")).collect()}
    assert sum(got.values()) == 9 and None not in got
    assert abs(got.get("x", 0) - 6) <= 1 and abs(got.get("y", 0) - 3) <= 1


def test_union_evolving_adds_typed_nulls(spark):
    a = spark.createDataFrame([(1, "a", 3)], "test_1 int, test_2 string, test_3 int")
    b = spark.createDataFrame([(2, "b", 4.5)], "test_1 int, test_2 string, extra double")
    out = reshape.union_evolving([a, b])
    assert dict(out.dtypes) == {"test_1": "int", "test_2": "string", "test_3": "int", "extra": "double"}
    assert out.count() == 2


def test_failures_in_rule_order_and_null_passes(spark):
    df = spark.createDataFrame([(1, None), (None, 5)], "a int, b int")
    out = validate.annotate_failures(df, [("a missing", F.col("a").isNull()), ("b big", F.col("b") > 3)])
    got = [r.errors for r in out.collect()]
    assert got == [[], ["a missing", "b big"]]


def test_donor_quotas_hold_when_profiles_are_split(spark):
    # Made-up pool as above; a tiny block size forces the recipients' ranking to be split.
    rows = [(f"d{i}", "p", "x" if i < 4 else "y") for i in range(6)] + [(f"r{i}", "p", None) for i in range(9)]
    df = spark.createDataFrame(rows, "uid string, grp string, v string")
    spark.conf.set("panelkit.panel.rowsPerBlock", "2")
    try:
        out = impute.impute_nearest_donor(df, "v", ["grp"], key="uid", seed=1)
        got = {r.v: r.n for r in out.where(F.col("uid").startswith("r")).groupBy("v").agg(F.count("*").alias("n")).collect()}
    finally:
        spark.conf.unset("panelkit.panel.rowsPerBlock")
    assert sum(got.values()) == 9 and None not in got
    assert abs(got.get("x", 0) - 6) <= 1 and abs(got.get("y", 0) - 3) <= 1
