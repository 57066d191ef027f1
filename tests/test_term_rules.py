"""Required and forbidden terms in made-up job texts."""

from panelkit.operators.terms import TermRule, texts_with_terms
from panelkit.plans.occupation import match_terms

RULES = {"home": TermRule([[["wfh"]], [["A", "B"], ["C"]]], ["X"]), "any": TermRule([[["AB"]]])}


def test_terms_of_one_group_may_not_come_from_both_texts(spark):
    rules = {name: TermRule([[[t.upper() for t in g] for g in way] for way in r.required], r.forbidden) for name, r in RULES.items()}
    jobs = [("wFh", None), ("a", "c"), ("a c", None), (None, "xcb"), (None, None), ("", ""), ("ab", "x"), ("b", "b")]
    df = spark.createDataFrame(jobs, "work_main_job_title string, work_main_job_role string")
    found = {(r[0], r[1], r.rule): (r.required, r.forbidden, r.matched) for r in match_terms(df, rules).collect()}
    assert len(found) == 2 * len(jobs)
    no = (False, False, False)
    assert [found[(*job, "home")] for job in jobs] == [
        (True, False, True), no, (True, False, True), (True, True, False), no, no, (False, True, False), no
    ]
    assert [job for job in jobs if found[(*job, "any")][2]] == [("ab", "x")]


def test_long_texts_are_not_cut_up(spark):
    texts = spark.createDataFrame([("x" * 5000 + "\u00e9ab",), ("b",)], "text string")
    found = texts_with_terms(texts, spark.createDataFrame([("\u00e9a",), ("b",), ("c",)], "term string"))
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((len(r.text), r.term) for r in found.collect()) == [(1, "b"), (5003, "b"), (5003, "\u00e9a")]
