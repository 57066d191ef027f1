import os

import pytest

from panelkit.llm import pieces

TEXTS = [
    "The quick brown fox jumps over the lazy dog. It's a well-known sentence, isn't it?",
    "Der schnelle braune Fuchs; voix ambiguë d'un cœur qui au zéphyr préfère les jattes",
    "  two  blanks\n\n\tand a tab, f(x)=x**2; // 1234.56 ",
    "日本語のテキスト και ελληνικά हिन्दी में 😀🏽 ꙮ \u0000 end",
    "nananananana aaaaaaaaaaaaaaaa Antionedti, thrent",
    "http://www.example.com/a-b_c?d=e&f=1",
    "word " * 5000,
    "x",
    " ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.default_vocabulary()


def test_ids_equal_the_library_and_decode_to_the_text(docs_of, vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    docs = docs_of([*TEXTS, "", None, "y" * 100_000]).withColumnRenamed("source", "part").withColumnRenamed("lang", "word")
    for group in (10**7, 200):
        encoded = pieces.encode(docs, vocabulary, group).cache()
        rows = {r.doc_id: r for r in encoded.collect()}
        for i, text in enumerate(TEXTS):
            assert rows[i].ids == library.encode(text), text
        assert all(r.exact for r in rows.values()) and len(rows) == len(TEXTS) + 3
        assert rows[9].ids == rows[10].ids == []
        back = dict(pieces.decode(encoded, vocabulary).collect())
        assert back == dict(enumerate([*TEXTS, "", "", "y" * 100_000]))


def test_long_runs_have_the_ids_of_the_library(docs_of, vocabulary):
    import hashlib

    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    texts = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(300)]
    texts += [f"a{' ' * (n % 40)}{c * n} b{c * n}" for c in "-=*.#_/ é語\n" for n in (9, 16, 17, 20, 33, 61, 62, 80, 200)]
    got = {r.doc_id: r for r in pieces.encode(docs_of(texts), vocabulary).collect()}
    assert [t for i, t in enumerate(texts) if got[i].ids != library.encode(t) or not got[i].exact] == []


def test_empty_table_and_repeated_rows(docs_of, vocabulary):
    assert pieces.encode(docs_of([]), vocabulary).count() == 0
    docs = docs_of(["one two"])
    assert pieces.encode(docs.union(docs), vocabulary).count() == 2


def test_documents_are_shuffled_once(docs_of, vocabulary):
    encoded = pieces.encode(docs_of(TEXTS), vocabulary)
    encoded.collect()
    plan = encoded._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning(part#") == 1


def test_common_words_are_encoded_in_many_tasks(docs_of, vocabulary):
    text = " ".join(f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst")
    common = pieces.common_words(docs_of([text, text]), vocabulary, 2 * len(text))
    assert common.count() == 100 and len(common.inputFiles()) > 20


def test_pieces_reach_executors_without_further_python_processes(spark, vocabulary):
    edges = pieces.lattice(spark.range(3).selectExpr("string(id) as word"), vocabulary, [])
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan
