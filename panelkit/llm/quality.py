"""Repetition rules: how much of a text stands in repeated lines and repeated runs of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import hashing
from panelkit.llm.corpus import documents, map_rows

#: Largest share of a text's word characters that may stand in repeats of earlier runs of so many words.
RUN_LIMITS = {5: 0.15, 7: 0.13, 10: 0.10}
#: Largest share of a text's word characters that may stand in lines equal to an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
BLANK = " \t\n\v\f\r"

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, dup_line_share double, repeat_share array<double>"
)


def measure(text: str, run_limits: dict[int, float], line_limit: float) -> tuple:
    """The measures of one text, in the order of ``SCHEMA`` without the id."""
    words, lengths = hashing.words(text)
    chars, n = int(lengths.sum()), len(words)

    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, line.translate(_WIDE).split(" ")))
        elif line.strip(BLANK):
            seen.add(line)

    sums = hashing.prefix_sums(words)
    triples = hashing.windows(sums, 3)
    repeat_words = 0
    if len(triples) > 1:
        _, group, counts = np.unique(triples, return_inverse=True, return_counts=True)
        repeat_words = int(hashing.covered(counts[group] > 1, 3, n).sum())
    shares = []
    for width in run_limits:
        runs = hashing.windows(sums, width)
        later = hashing.repeats(runs) if repeat_words and len(runs) > 1 else np.zeros(0, bool)
        shares.append(float(lengths[hashing.covered(later, width, n)].sum()) / chars if later.any() else 0.0)
    line_share = dup_chars / chars if chars else 0.0
    failed = n < MIN_WORDS or 100 * repeat_words > 50 * n
    kept = not failed and line_share <= line_limit and all(s <= m for s, m in zip(shares, run_limits.values()))
    symbols = sum(map(text.count, SYMBOLS))
    return n, chars, symbols, dup_lines, repeat_words, failed, kept, line_share, shares


_WIDE = dict.fromkeys(map(ord, BLANK), " ")


def repetition(
    docs: DataFrame, run_limits: dict[int, float] = RUN_LIMITS, line_limit: float = LINE_LIMIT
) -> DataFrame:
    """Measure repetition in every whole text of ``docs(doc_id, text)`` and decide which texts to keep.

    A word is a run of characters other than blanks. ``n_repeat_words`` counts words in three-word windows
    that occur twice or more; ``repeat_share`` gives, per run length, the share of word characters inside
    later occurrences of repeated runs. A null or empty text has no words and is not kept. Repeated rows
    give repeated results; other columns are ignored.
    """

    def rows(texts: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in texts:
            yield (doc_id, *measure(text or "", run_limits, line_limit))

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text")), rows, SCHEMA)


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """The repetition measures and verdict of every document."""
    return repetition(documents(spark, root))
