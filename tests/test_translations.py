"""Translations of made-up answers."""

import random
import re
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelkit.plans import translations
from panelkit.plans.tables import table


@pytest.fixture(scope="module")
def returned(spark):
    def build(rows):
        columns = "visit_id string, target_column_name string, old_value string, new_value string, returned_datetime timestamp_ntz"
        return spark.createDataFrame(rows, columns)

    return build


def test_counts_add_up_and_worklist_has_the_unsent_texts(spark, sf001):
    out = tempfile.mkdtemp(prefix="panelkit-translations-")
    translations.write_translations(spark, sf001, out)
    done = spark.read.parquet(f"{out}/translated")
    cells = [F.col(c).isNotNull().cast("int") for c in translations.TEXT_COLUMNS]
    before = translations._texts(table(spark, sf001, "visits")).select("visit_id", sum(cells[1:], cells[0]).alias("n"))
    wrong = done.join(before, "visit_id").where("n_translated + n_waiting + n_unsent != n")
    assert wrong.count() == 0 and done.count() == before.count() > 0
    assert done.agg(F.sum("n_unsent")).first()[0] == spark.read.parquet(f"{out}/to_translate").count()


def by_hand(text, phrases):
    """Replace phrases word by word; ``phrases`` maps words to their translation."""
    words, out, end, i, n = list(re.finditer(r"[^\W_]+", text)), "", 0, 0, 0
    lower = [w[0].lower() for w in words]
    while i < len(words):
        size = max((k for k in range(1, len(words) - i + 1) if tuple(lower[i : i + k]) in phrases), default=0)
        if size:
            out += text[end : words[i].start()] + phrases[tuple(lower[i : i + size])]
            end, n = words[i + size - 1].end(), n + 1
        i += max(size, 1)
    return out + text[end:], n


def test_longest_phrases_from_the_left_are_replaced(spark, returned):
    draw = random.Random(3)
    phrases = {("a",): "[a b]", ("a", "b"): "$1", ("b", "c", "d"): "", ("d", "d"): "a", ("é",): "e\\"}
    rows = [("v", "free_text_comment", "-".join(k).upper() + "!", v, datetime(2021, 1, 2)) for k, v in phrases.items()]
    rows += [("w", "x", "A  b", "older", datetime(2021, 1, 1)), ("w", "x", "a b", "undated", None)]
    rows += [("w", "x", "c", None, None), ("w", "x", "...", "no words", None)]
    texts = {"", "...", "a", "!a, B; c d", "É a"} | {
        "".join(draw.choice(["a", "b", "c", "d", "É", " ", "  ", ", ", "-", ". "]) + draw.choice([" ", "-", ""]) for _ in range(12))
        for _ in range(200)
    }
    frame = spark.createDataFrame([(t,) for t in texts], "raw_text string")
    found = translations.find_phrases(frame, translations.phrase_table(returned(rows)))
    new_text, n = translations.replace_found(F.col("raw_text"), F.col("found"))
    done = frame.join(found, "raw_text").select("raw_text", new_text, n).collect()
    expected = {t: by_hand(t, phrases) for t in texts}
    assert {r[0]: (r[1], r[2]) for r in done} == {t: x for t, x in expected.items() if x[1]}


def replaced(spark, returned, texts, phrases):
    rows = [("v", "free_text_comment", " ".join(k), v, datetime(2021, 1, 2)) for k, v in phrases.items()]
    frame = spark.createDataFrame([(t,) for t in texts], "raw_text string")
    found = translations.find_phrases(frame, translations.phrase_table(returned(rows)))
    new_text, n = translations.replace_found(F.col("raw_text"), F.col("found"))
    return {r[0]: (r[1], r[2]) for r in frame.join(found, "raw_text").select("raw_text", new_text, n).collect()}


def test_long_phrases_are_replaced_where_they_occur_whole(spark, returned):
    draw, phrases = random.Random(5), {("a", "b"): "1", ("b", "b", "a"): "2"}
    texts = [[draw.choice("ab") for _ in range(200)] for _ in range(12)]
    for i, size in enumerate([7, 8, 9, 20, 63, 64, 65, 71, 72, 73, 100, 130] * 3):
        start = draw.randrange(200 - size)
        words = texts[i % 12][start : start + size]
        phrases[tuple(words)] = f"<{i}>"
        phrases[(*words, *texts[i % 12][start + size : start + size + 9], "c")] = "differs at its end"
    texts = [" ".join(t) for t in texts]
    assert replaced(spark, returned, texts, phrases) == {t: by_hand(t, phrases) for t in texts}


def test_time_does_not_grow_with_the_lengths_of_phrases(spark, returned):
    phrases = {("a", "b") * k: f"<{k}>" for k in (1, *range(25, 1501, 25))}
    text = "a b " * (3 * 1500 + 1475 + 2)
    start = time.monotonic()
    assert replaced(spark, returned, [text], phrases) == {text: ("<1500> " * 3 + "<1475> <1> <1> ", 6)}
    assert time.monotonic() - start < 180  # comparing the text with each length takes several times as long


def test_answers_without_phrases_stay_as_they_are(spark, sf001):
    rows = translations.replace_phrases(spark, sf001).collect()
    phrases = {tuple(r.words): r.new_value for r in translations.phrase_table(table(spark, sf001, "translations")).collect()}
    assert rows and all((r.new_text, r.n_replaced) == by_hand(r.raw_text, phrases) for r in rows)
