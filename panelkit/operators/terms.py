"""Rules of required and forbidden terms over many texts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TermRule:
    """``required`` lists ways to meet the rule. A way is a list of groups, of each of which the text must hold a term.

    ``forbidden`` lists terms of which it may hold none.
    """

    required: Sequence[Sequence[Sequence[str]]]
    forbidden: Sequence[str] = ()


def texts_with_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Which of ``terms(term)`` each of ``texts(text)`` holds, also inside words: (text, term).

    The terms go to every task, and each text is searched where it lies. So the cost grows with the length of the texts,
    not with its square, and only terms that were found are shuffled.
    """
    return texts.join(F.broadcast(terms), F.contains("text", "term")).select("text", "term").distinct()


def judge_texts(texts: DataFrame, rules: Mapping[str, TermRule]) -> DataFrame:
    """The rules whose requirement a text meets and those of which it holds a forbidden term: (text, required, forbidden).

    Texts without any term of the rules have no row.
    """
    rows = [
        (name, "required", way, group, term)
        for name, rule in rules.items()
        for way, groups in enumerate(rule.required)
        for group, terms in enumerate(groups)
        for term in terms
    ]
    rows += [(name, "forbidden", way, 0, term) for name, rule in rules.items() for way, term in enumerate(rule.forbidden)]
    wanted = texts.sparkSession.createDataFrame(rows, "rule string, part string, way int, group int, term string")
    index = texts_with_terms(texts, wanted.select("term").distinct())
    groups = wanted.groupBy("rule", "part", "way").agg(F.count_distinct("group").alias("groups"))
    met = index.join(wanted, "term").groupBy("text", "rule", "part", "way").agg(F.count_distinct("group").alias("groups"))
    met = met.join(groups, ["rule", "part", "way", "groups"], "left_semi")
    parts = [F.collect_set(F.when(F.col("part") == part, F.col("rule"))).alias(part) for part in ("required", "forbidden")]
    return met.groupBy("text").agg(*parts)
