import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import quality


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
        len(words) < 50 or 100 * len(inside) > 50 * len(words),
    )


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab \n\t#é  |😀\x0b\x1c"), max_size=120))
def test_measures_equal_a_direct_count(text):
    assert quality.measure(text, quality.RUN_LIMITS, quality.LINE_LIMIT)[:6] == by_hand(text)


def test_verdicts(docs_of):
    plain = " ".join(f"w{i}" for i in range(200))
    runs = plain + " " + " ".join(f"w{i}" for i in range(60))
    lines = plain + "\n" + "\n".join(["w1 x y1 z1 again and again"] * 12)
    rows = {r.doc_id: r for r in quality.repetition(docs_of([plain, runs, lines, "", None, "a " * 500])).collect()}
    assert [rows[i].kept for i in range(6)] == [True, False, False, False, False, False]
    assert [rows[i].base_failed for i in range(3)] == [False, False, False]
    assert rows[4][1:7] == rows[3][1:7]


def test_empty_table_and_repeated_rows(docs_of):
    assert quality.repetition(docs_of([])).count() == 0
    docs = docs_of(["one two three"])
    assert quality.repetition(docs.union(docs)).count() == 2
