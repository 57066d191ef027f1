import random

import numpy as np

from panelkit.llm import toxicity

PLAIN = "river stone garden window morning paper bridge candle market winter".split()
RUDE = ["grumblefoot", "grumblehead", "snarkling"]  # made-up insults


def text(seed, rude):
    draw = random.Random(seed)
    words = [draw.choice(PLAIN) + draw.choice("abcdefgh") for _ in range(60)]
    for _ in range(6 * rude):
        words.insert(draw.randrange(60), draw.choice(RUDE))
    return " ".join(words)


def test_search_equals_comparing_with_every_example():
    draw = random.Random(7)

    def vector():
        places = sorted(draw.sample(range(30), draw.randint(1, 5)))
        weights = np.array([draw.choice([0.5, 1.0, 2.0]) for _ in places])
        return places, (weights / np.sqrt(weights @ weights)).tolist()

    rows = [(i, draw.randint(0, 1), *vector()) for i in range(900)]
    index = toxicity.Neighbours(rows, 30, block=16)
    for _ in range(100):
        places, weights = vector()
        query = dict(zip(places, weights))
        every = sorted((round(sum(query.get(p, 0) * w for p, w in zip(r[2], r[3])), 9) for r in rows), reverse=True)
        got = [c for c, _, taken in index.search(places, weights, 15) for _ in range(taken)]
        assert np.allclose(got, [c for c in every[:15] if c > 0], atol=1e-8)


def test_learnt_scores(spark, docs_of):
    texts = [text(i, i % 4 == 0) for i in range(400)]
    docs = docs_of([*texts, "", None, "12 %%", text(1000, True) * 300])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(999, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all(got[i].predicted == (i % 4 == 0) for i in range(200, 400))
    assert [got[i].predicted for i in (400, 401, 402, 403)] == [0, 0, 0, 1]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert got[200].evidence and all(e % 4 == 0 for e in got[200].evidence)


def test_without_labels_nothing_is_toxic(spark, docs_of):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(docs_of(["some text"]), none)
    assert [r.predicted for r in toxicity.score(docs_of(["some text", None]), model).collect()] == [0, 0]
