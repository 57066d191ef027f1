import random

from panelkit.llm import language

VOCABULARY = {
    "x": ["thren", "oforth", "andin", "hesting", "wither", "shoul"],
    "y": ["ñarro", "ciónde", "lloque", "menteos", "asique", "porla"],
}


def text(lang, n, seed):
    draw = random.Random(f"{lang}{seed}")
    return " ".join(draw.choice(VOCABULARY[lang]) + draw.choice(VOCABULARY[lang]) for _ in range(n))


def test_languages_are_told_apart(docs_of):
    rows = [(text(lang, 80, i), lang, None) for i in range(40) for lang in "xy"]
    found = language.language_dictionaries(docs_of(rows + [(None, "x", None), ("abc", None, None)]))
    assert sorted(found) == ["x", "y"] and len({len(c) for c in found.values()}) == 1
    held = docs_of([text("x", 60, 900), text("y", 60, 901), text("y", 20000, 902), "", None, "12 -- 34"])
    got = {r.doc_id: r for r in language.identify(held, found).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["x", "y", "y", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert not got[3].accepted and got[0].accepted


def test_a_tiny_or_letterless_language_leaves_the_others_alone(docs_of):
    rows = [(text(lang, 80, i), lang, None) for i in range(40) for lang in "xy"]
    rows += [("ab", "a", None), ("12 -- 34", "b", None)]
    found = language.language_dictionaries(docs_of(rows))
    assert sorted(found) == ["a", "x", "y"] and min(len(found[lang]) for lang in "xy") > 10_000
    held = docs_of([text(lang, n, 900 + n) for n in (3, 10, 60) for lang in "xy"])
    assert [r.lang_pred for r in language.identify(held, found).orderBy("doc_id").collect()] == ["x", "y"] * 3


def test_a_language_with_little_text_is_still_found(docs_of):
    rows = [(text("x", 80, i), "x", None) for i in range(40)] + [(text("y", 40, i), "y", None) for i in range(2)]
    found = language.language_dictionaries(docs_of(rows))
    assert len(found["y"]) < len(found["x"]) / 8
    held = docs_of([text(lang, 40, 900 + i) for i in range(5) for lang in "xy"])
    assert [r.lang_pred for r in language.identify(held, found).orderBy("doc_id").collect()] == ["x", "y"] * 5


def test_without_labels_every_text_is_undetermined(docs_of):
    assert language.language_dictionaries(docs_of([("abc", None, None)])) == {}
    assert [r.lang_pred for r in language.identify(docs_of(["abc"]), {}).collect()] == ["und"]


def test_copies_of_a_text_count_once(docs_of):
    """Five hundred copies of one made-up text do not take the place of the others."""
    texts = [(f"made up text {'abcdefghij'[i % 10] * (i // 10 + 1)} here", "en", None) for i in range(100)]
    dictionaries = language.language_dictionaries(docs_of(texts + [("copied words only", "en", None)] * 500), texts_per_language=101)
    once = language.language_dictionaries(docs_of([*texts, ("copied words only", "en", None)]), texts_per_language=101)
    assert dictionaries == once and dictionaries["en"].count(b"copied") <= 1
