import re

from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import privacy

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def checksum(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def by_hand(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(0, *m.span()) for m in EMAIL.finditer(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and checksum(digits(m))]
    return out + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("ab1029+-. @_é()"), max_size=60))
def test_known_forms_equal_a_direct_search(text):
    assert privacy.personal_data(text) == by_hand(text)


# Made-up people, addresses and numbers.
def test_words_that_give_an_address_away_are_removed(docs_of):
    filler = ["alpha beta", "gamma delta", "epsilon zeta", "eta theta", "iota kappa"]
    texts = [f"the {a} zebedee writes from zeb.x@mail.example.org the {a[::-1]}" for a in filler]
    texts += [f"the garden of {a}" for a in filler] + ["", None, "4111 1111 1111 1111, +1 (555) 555-0100", "zebedee", *["the rest"] * 9]
    docs = docs_of(texts)
    rows = {r.doc_id: r.spans for r in privacy.find_personal_data(docs).collect()}
    assert len(rows) == len(texts)
    masked = privacy.mask(texts[0], [tuple(s) for s in rows[0]])
    assert masked == "the alpha beta [term] [term] [term] [email] the ateb ahpla"
    assert rows[5] == rows[10] == rows[11] == []
    assert [tuple(s) for s in rows[13]] == [(4, 0, 7)]
    assert [s.kind for s in rows[12]] == [2, 3]
    assert privacy.find_personal_data(docs_of([])).count() == 0


# Made-up people and addresses.
def test_a_name_far_from_the_address_is_removed(docs_of):
    texts = [f"quagmire {i} {'the rest ' * 30} of it by mail {i} q.x@mail.example.org" for i in range(4)]
    docs = docs_of([*texts, "the  quagmire", *["the rest of it by mail"] * 9])
    rows = {r.doc_id: [tuple(s) for s in r.spans if s.kind == 4] for r in privacy.find_personal_data(docs).collect()}
    assert rows == {i: [(4, 0, 8)] if i < 4 else [(4, 5, 13)] if i == 4 else [] for i in range(14)}


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 100_000, "a@" * 100_000):
        privacy.personal_data(run)
