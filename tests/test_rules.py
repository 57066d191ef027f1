"""Rules kept as table rows, and the outcomes of validation; all rows are made up."""

import os
import tempfile

import pytest

from panelkit.operators import rules, validate
from panelkit.plans import runs


def _broken(spark, rows, *rule):
    df = spark.sql(f"SELECT * FROM VALUES {rows} AS t(k, name, age, day, seen)")
    table = spark.createDataFrame([("r", *rule, *[None] * (7 - len(rule)))], rules.RULES)
    return sorted((r.k, r.column_name, r.value) for r in rules.failing_cells(df, table, ["k"]).collect())


ROWS = """
(1, 'Ab', 5, TIMESTAMP_NTZ'2021-05-01 10:00:00', DATE'2021-05-01'),
(2, 'ab', 1, TIMESTAMP_NTZ'2021-05-02 10:00:00', NULL),
(3, NULL, NULL, NULL, DATE'2021-05-01'),
(4, 'Ab ', 11, TIMESTAMP_NTZ'2020-01-01 00:00:00', DATE'2019-01-01')
"""


@pytest.mark.parametrize(
    ("rule", "broken"),
    [
        (("name", "given"), [(3, "name", None)]),
        (("name", "matches", "^A.$"), [(2, "name", "ab"), (4, "name", "Ab ")]),
        (("name", "one of", None, ["Ab", "x"]), [(2, "name", "ab"), (4, "name", "Ab ")]),
        (("age", "number between", None, None, "5", "10"), [(2, "age", "1"), (4, "age", "11")]),
        (("age", "number between", None, None, "5"), [(2, "age", "1")]),
        (("day", "date between", None, None, "2020-06-01"), [(4, "day", "2020-01-01")]),
        (("day", "date between", None, None, "2020-06-01", "2021-05-01 10:00:00"), [(2, "day", "2021-05-02"), (4, "day", "2020-01-01")]),
        (("day", "date between", None, None, None, None, "seen"), [(1, "day", "2021-05-01"), (4, "day", "2020-01-01")]),
        (("seen", "date between", None, None, "2020-01-01"), [(4, "seen", "2019-01-01")]),
    ],
)
def test_each_check_fails_and_passes(spark, rule, broken):
    assert _broken(spark, ROWS, *rule) == broken


def test_unknown_columns_and_checks_are_errors(spark):
    for rule in (("nobody", "given"), ("name", "guess")):
        with pytest.raises(ValueError, match="no such column or check: (nobody|guess)"):
            _broken(spark, ROWS, *rule)


def test_rules_change_without_code(spark, sf001):
    out = tempfile.mkdtemp(prefix="panelkit-rules-")
    path, found = os.path.join(out, "rules"), os.path.join(out, "found")
    runs.run_column_checks(spark, sf001, path, found)
    assert spark.read.parquet(found).select("rule").distinct().count() > 3
    spark.createDataFrame([("all old", "member_age_1", "number between", None, None, "200", None, None)], rules.RULES).write.mode(
        "overwrite"
    ).parquet(path)
    runs.run_column_checks(spark, sf001, path, found)
    assert [r.rule for r in spark.read.parquet(found).select("rule").distinct().collect()] == ["all old"]


def test_outcomes_hold_every_row_once_and_every_failure(spark):
    df = spark.sql("SELECT * FROM VALUES (1, array('a', 'b')), (2, array('b')), (3, CAST(array() AS array<string>)) AS t(k, errors)")
    rows = validate.outcomes(df, df.k > 1).collect()
    assert sorted((r.k, r.outcome, r.failure or "") for r in rows) == [
        (1, "failure", "a"), (1, "failure", "b"), (1, "invalid", ""), (2, "failure", "b"), (2, "valid", ""), (3, "valid", "")
    ]


def test_swab_results_are_split_in_one_pass(spark, sf001):
    out = tempfile.mkdtemp(prefix="panelkit-swabs-")
    runs.run_swab_validation(spark, sf001, out)
    rows = spark.read.parquet(out)
    distinct = spark.read.parquet(f"{sf001}/swab_results.parquet").distinct().count()
    assert rows.where("outcome != 'failure'").count() == distinct
    assert rows.where("outcome = 'valid' AND NOT valid_any OR outcome = 'invalid' AND valid_any").count() == 0
    assert rows.where("outcome = 'failure'").count() == rows.where("outcome != 'failure'").selectExpr("explode(errors)").count()
