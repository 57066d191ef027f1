import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelkit.llm import divergence


def by_hand(rows, top=200):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups, stands_in, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        found = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(found)
        stands_in[lang or ""].update(set(found))
        sources[lang or ""].add(source or "")
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in stands_in[lang].items() if n >= 3]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share = {s: shares(groups[lang, s]) for s in names}
        usual = shares(sum((groups[lang, s] for s in names), Counter()))
        for s in names:
            p = share[s]
            pairs = [(-sum((p[t] - share[o][t]) ** 2 // share[o][t] for t in kept), o.encode()) for o in names - {s}]
            more = [t for t in kept if groups[lang, s][t] and p[t] > usual[t]]
            used = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in more]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(used)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


def corpus():
    draw = random.Random(5)
    words = ["the", "The", "visit", "Über", "über", "naïve", "é", "x_y", "don't", "東京", "a1b", "Straße"]
    words += [f"w{a}{b}" for a in "abcdefgh" for b in "klmnopqrst"]
    rows = []
    for _ in range(300):
        lang, source = draw.choice(["en", "en", "fr", None]), draw.choice(["a", "b", "é", "", None])
        chosen = draw.sample(words, 12)
        rows.append((" ".join(draw.choice(chosen) for _ in range(draw.randrange(60))), lang, source))
    return [*rows, *rows[:5], (None, "en", "silent"), ("alone", "de", "one"), ("twice twice", "it", "x"), ("", "it", "y")]


@pytest.mark.parametrize("sizes", [{}, {"hashed_terms": 40, "shard_terms": 7, "block": 50}])
def test_equals_a_direct_count(docs_of, sizes):
    """With small sizes, most terms are counted by the join, and the rest lies in many shards."""
    docs = docs_of(corpus()).withColumnRenamed("n_chars", "term").withColumnRenamed("doc_id", "n")
    found = [tuple(r) for r in divergence.audit(docs, top_terms=20, **sizes).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_hand(corpus(), top=20)


@pytest.mark.parametrize("n", [1, 2, 9, 5000])
def test_perfect_hash_gives_each_term_its_own_slot(n):
    hashes = divergence._hashes([b"term%d" % i for i in range(n)])
    seeds, slots = divergence.perfect_hash(hashes)
    assert sorted(slots) == list(range(n))
    assert len(seeds) == n // 4 + 1
    assert (divergence._slots(hashes, seeds[(hashes % np.uint64(len(seeds))).astype(int)], n) == slots).all()


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 10**14, 3 * 10**14 + 7]), np.array([9 * 10**14 + 1])
    assert divergence._shares(counts, total).tolist() == [1 + 10**9 * (n + 1) // int(total[0]) for n in counts.tolist()]


def test_empty_table(docs_of):
    assert divergence.audit(docs_of([])).count() == 0
