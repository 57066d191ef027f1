import random
from collections import Counter

import pytest

from panelkit.llm import passages


def by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((len(d), len(gone), spans, bytes(b for i, b in enumerate(d) if i not in gone)))
    return out


def corpus(seed):
    draw = random.Random(seed)

    def prose(n):
        return "".join(draw.choice(["tha ", "en", "ri", "é", "lu ", "ke"]) for _ in range(n))

    shared = [prose(n) for n in (25, 40, 90, 200)]
    texts = [prose(draw.randrange(120)) + draw.choice(shared) + prose(draw.randrange(120)) for _ in range(40)]
    for _ in range(15):  # copies with one change
        t = draw.choice(texts)
        i = draw.randrange(len(t))
        texts.append(t[:i] + "X" + t[i + 1 :])
    return [*texts, texts[0], texts[0], "ab" * 200, "a" * 300, "", None, "short", prose(1500) + texts[3] * 2]


@pytest.mark.parametrize(("seed", "together"), [(1, 20_000), (2, 2), (3, 20_000)])
def test_equals_comparing_all_windows(docs_of, seed, together):
    texts = corpus(seed)
    docs = docs_of(texts).withColumnRenamed("lang", "mark").withColumnRenamed("source", "key")
    rows = passages.remove_repeats(docs, length=60, digit=12, together=together).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert len(rows) == len(texts)
    for i, want in enumerate(by_hand(texts, 60)):
        assert got[i] == want, i


def test_empty_table_and_repeated_rows(docs_of):
    assert passages.remove_repeats(docs_of([])).count() == 0
    docs = docs_of(["x y " * 20 + "z" * 150])
    assert [r.n_removed for r in passages.remove_repeats(docs.union(docs)).collect()] == [230, 230]
