import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import decontamination as d


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["tha", "en", "ri", "os", "lu", "ke"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def edited(text, n, seed):
    draw = random.Random(seed)
    for _ in range(n):
        i = draw.randrange(len(text))
        text = text[:i] + draw.choice(["", "x", text[i] + "y"]) + text[i + 1 :]
    return text


def distance(a, b):
    """Fewest edits between a and any part of b, by the full table."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 12), st.sampled_from([(50, 50), (0, 50), (50, 0), (0, 0)]))
def test_a_passage_within_the_budget_is_always_found(seed, n, around):
    item = prose(seed, 30)[:150]
    copy = edited(item, n, seed)
    text = prose(seed + 1, around[0]) + copy + prose(seed + 2, around[1])
    found = d.Passages([(1, item)], d.Q, d.ERROR_RATE, d.PASSAGE).search(text)
    least = distance(item, text)
    assert bool(found) == (least <= int(len(item) * d.ERROR_RATE))
    assert not found or found[0][3] == least


def test_a_deletion_at_the_edge_of_a_document_costs_one_edit():
    item, more = prose(1, 60)[:200], prose(2, 50)
    passages = d.Passages([(1, item)], d.Q, d.ERROR_RATE, d.PASSAGE)
    for text in (item[:100] + item[101:], more + item[:-1], item[1:] + more, item[:50] + item[51:] + more):
        assert [(h[0], h[3]) for h in passages.search(text)] == [(1, 1)]


def test_documents_with_edited_and_partial_passages(spark, docs_of):
    items = {i: prose(1000 + i, 40) for i in range(30)} | {30: prose(5, 300)}
    rows = [(i, t) for i, t in items.items()] + [(31, "short"), (32, None), (None, prose(77, 40)), (3, items[3])]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    texts = [prose(i, 300) for i in range(40)]
    texts[3] += items[7].upper()
    texts[4] = edited(items[8], 6, 1) + texts[4]
    texts[5] += items[30][500:1000] + texts[5]
    docs = docs_of([*texts, "", None, "short", items[9]])
    want = {(3, 7), (4, 8), (5, 30), (43, 9)}
    for block in (10**6, 3000):
        got = d.find_passages(docs, benchmark, block_characters=block).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert d.find_passages(docs, benchmark.limit(0)).count() == 0


def test_common_grams_do_not_hide_passages():
    start = "which of the following best describes the "
    items = [(i, start + prose(i, 25)) for i in range(60)]
    passages = d.Passages(items, d.Q, d.ERROR_RATE, d.PASSAGE)
    assert np.all(passages.bound >= 1)
    assert [h[0] for h in passages.search(prose(99, 40) + items[17][1] + start)] == [17]
