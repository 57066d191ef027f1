import random

import numpy as np
import pytest

from panelkit.llm import near_duplicates as nd
from panelkit.llm.components import components


def prose(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def changed(words, n, seed):
    draw, out = random.Random(seed), list(words)
    for _ in range(n):
        out[draw.randrange(len(out))] = f"x{draw.randrange(10**6)}"
    return out


def by_hand(a, b):
    """Similarity by the full alignment table, for texts without repeated shingles."""
    a, b = ([tuple(w[i : i + 5]) for i in range(len(w) - 4)] for w in (a, b))
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b, 1):
            new.append(row[j - 1] + 1 if x == y else max(row[j], new[-1]))
        row = new
    return row[-1] / (len(a) + len(b) - row[-1])


def test_similarity_equals_the_full_alignment():
    for seed in range(60):
        a = prose(seed, 150)
        b = changed(a, seed % 12, seed)
        if seed % 3 == 0:
            b = b[70:90] + b[:70] + b[90:]
        got = nd.similarity(nd.shingles(" ".join(a), 5), nd.shingles(" ".join(b), 5), 0.6)
        want = by_hand(a, b)
        assert got == pytest.approx(want) if want >= 0.6 else got == 0


def test_groups_equal_those_of_all_pairs(docs_of):
    texts, passage = [], prose(999, 60)
    for g in range(12):
        base = prose(g, 120)
        texts += [changed(base, k % 5, 100 * g + k) for k in range(g)] + [base]
    texts += [prose(500 + i, 60) + passage for i in range(30)] + [["one", "two"], ["one", "two"], ["one", "three"]]
    ids = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if a == texts[j] or min(len(a), len(texts[j])) > 5 and by_hand(a, texts[j]) >= 0.8:
                low, high = sorted((ids[i], ids[j]))
                ids = [low if x == high else x for x in ids]
    docs = docs_of([" ".join(t) for t in texts] + ["", None, " \n"]).withColumnRenamed("source", "copy")
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    n = len(texts)
    assert got == dict(enumerate(ids)) | {n: n, n + 1: n, n + 2: n}


def test_copies_that_resemble_only_their_original_are_grouped(docs_of):
    original = prose(1, 400)
    texts = [" ".join(changed(original, 8, i)) for i in range(300)]
    texts.insert(150, " ".join(original))
    near = {i for i, t in enumerate(texts) if by_hand(original, t.split()) >= 0.8}
    assert len(near) > 200
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs_of(texts)).collect()}
    assert {got[i] for i in near} == {got[150]}


def families():
    """Made-up texts in threes, the last two of which are near duplicates, while the first resembles both less."""
    texts = []
    for g in range(24):
        last = changed(prose(2000 + g, 120), 3, g)
        texts += [changed(last, 6, 100 + g), last, changed(last, 2, 200 + g)]
    pairs = [(i + 1, i + 2) for i in range(0, len(texts), 3)]
    assert all(by_hand(texts[a], texts[b]) >= 0.8 > max(by_hand(texts[a - 1], texts[a]), by_hand(texts[a - 1], texts[b])) for a, b in pairs)
    return [" ".join(t) for t in texts], pairs


def test_near_duplicates_that_a_third_text_resembles_are_grouped(docs_of):
    texts, pairs = families()
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs_of(texts)).collect()}
    assert got == {i: i for i in range(len(texts))} | {b: a for a, b in pairs}


def test_parity_maps_never_differ_more_than_the_texts():
    for seed in range(40):
        a = prose(seed, 300)
        a, b = (nd.shingles(" ".join(w), 5) for w in (a, changed(a, 2 * seed, seed)))
        bits = np.bitwise_count(np.frombuffer(nd.parities(a), np.uint8) ^ np.frombuffer(nd.parities(b), np.uint8))
        assert bits.sum() <= len(np.setxor1d(a, b))


def test_blocks_of_a_bucket_are_all_compared(spark):
    runs = nd.shingles(" ".join(prose(3, 100)), 5)
    rows = [(i, len(runs), [7], nd.parities(runs)) for i in range(12)]
    texts = spark.createDataFrame(rows, "id long, n int, keys array<long>, parity binary")
    groups = spark.createDataFrame([(0, 0), (1, 0), (2, 0)], "node long, least long")
    want = {(a, b) for b in range(12) for a in range(b) if b > 2}
    for block in (2, 5, 100):
        assert {tuple(r) for r in nd._apart(texts, groups, 0.8, False, block).collect()} == want


def test_empty_table_and_repeated_rows(docs_of):
    assert nd.near_duplicates(docs_of([])).count() == 0
    docs = docs_of(["a b c d e f g", "h i"])
    assert sorted(nd.near_duplicates(docs.union(docs)).collect()) == [(0, 0), (1, 1)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(61, 61)]
    random.Random(1).shuffle(links)
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == dict.fromkeys(range(100, 141), 100) | dict.fromkeys(range(7, 60), 7)


def test_components_of_a_graph_in_several_partitions(spark, monkeypatch):
    monkeypatch.setattr("panelkit.llm.components.ROWS", 20)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == dict.fromkeys(range(100, 141), 100) | dict.fromkeys(range(7, 60), 7)


def test_a_small_graph_takes_few_tasks(spark):
    many = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in many}
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    links = spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long").coalesce(1)
    try:
        for k, v in many.items():
            spark.conf.set(k, v)
        context.setJobGroup("small graph", "")
        assert dict(components(links).collect()) == dict.fromkeys(range(10), 0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    stages = {s for job in tracker.getJobIdsForGroup("small graph") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    # The links themselves are dealt out once, and then counted.
    assert 0 < tasks < 4 * 40


def test_sketches_of_short_and_long_texts():
    for n in (1, 2, 3, 4, 8, 300_000):
        keys = nd.sketches(np.arange(1, n + 1, dtype=np.uint64))
        assert len(set(keys.tolist())) == nd.SKETCHES


def test_repeated_rows_are_kept_once(docs_of):
    docs = docs_of(["a b c d e f g", "h i", "a b c d e f g", None])
    got = nd.drop_near_duplicates(docs.union(docs))
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [0, 1, 3]


def test_one_text_is_kept_of_each_pair_that_a_third_resembles(docs_of):
    texts, pairs = families()
    kept = {r.doc_id for r in nd.drop_near_duplicates(docs_of(texts)).collect()}
    assert kept == set(range(len(texts))) - {b for _, b in pairs}
