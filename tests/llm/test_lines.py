from pyspark.sql import functions as F

from panelkit.llm import lines


def pages():
    rows = [(f"own line {i}\n  All rights reserved \n\nown end {i}", None, "a") for i in range(20)]
    rows += [("All rights reserved", None, "b"), (None, None, "a"), ("", None, None), ("own line 1", None, "b")]
    return rows + [("All rights reserved", None, "a")]


def expected(text, source):
    if source != "a" or text is None:
        return text
    return "\n".join(x for x in text.split("\n") if x.strip() != "All rights reserved")


def check(got, rows):
    for i, (text, _, source) in enumerate(rows):
        assert got[i].text == expected(text, source), i
        assert got[i].n_dropped == (source == "a" and text is not None)


def test_lines_on_many_pages_of_a_site_go(docs_of):
    rows = pages()
    docs = docs_of(rows).withColumn("site", F.lit("clash")).withColumn("boilerplate", F.lit(1))
    small = lines.drop_boilerplate(docs, F.col("source"), ratio=0.5, min_pages=5)
    assert small.columns == [*docs.columns, "n_dropped"]
    check({r.doc_id: r for r in small.collect()}, rows)
    large = lines.drop_boilerplate(docs, F.col("source"), ratio=0.5, min_pages=5, broadcast_rows=0)
    check({r.doc_id: r for r in large.collect()}, rows)


def test_a_line_counts_once_a_page_and_needs_enough_pages(docs_of):
    docs = docs_of([("same\nsame\nsame\nsame\nsame\nsame", None, "a"), ("x", None, "a")])
    assert lines.drop_boilerplate(docs, F.col("source"), 0.1, 3).where("n_dropped > 0").count() == 0
    assert lines.drop_boilerplate(docs_of([]), F.col("source")).count() == 0


def test_copies_of_a_text_count_as_one_page(docs_of):
    rows = [(f"{' ' * i}first line\nsecond line" + "\n" * i, None, "a") for i in range(6)]
    rows += [(f"own line {i}\nfooter", None, "a") for i in range(6)]
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(docs_of(rows), F.col("source")).collect()}
    assert got == {i: t if i < 6 else f"own line {i - 6}" for i, (t, _, _) in enumerate(rows)}
