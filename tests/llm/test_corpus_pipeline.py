import random

import corpus_pipeline
from panelkit.llm import pieces


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["tha", "en", "ri", "os", "lu", "ke"]) for _ in range(3)) for _ in range(n))


def test_each_stage_takes_out_what_it_should(spark, docs_of, tmp_path):
    item = prose(5000, 40)
    footer = "All rights reserved by the publisher"
    texts = [f"{prose(i, 120)}\n{footer}" for i in range(60)]
    for i in range(0, 60, 3):
        texts[i] += " grumblefoot snarkling grumblefoot grumblehead snarkling"  # made-up insults
    texts[61:] = [texts[1].replace("tha", "tho", 1), f"{prose(900, 60)} {item}", None, ""]
    docs = docs_of([(t, "en", "a") for t in texts])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(48)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    near, leak, null, empty = range(60, 64)
    assert set(got) == {i for i in range(60) if i % 3} | {null}
    back = dict(pieces.decode(corpus_pipeline.run(spark, str(tmp_path)), pieces.default_vocabulary()).collect())
    assert back[1] == texts[1].removesuffix(f"\n{footer}")
    assert back[null] == ""


def test_one_copy_of_an_article_keeps_its_text(spark, docs_of):
    article = "\n".join(prose(i, 12) for i in range(8))
    docs = docs_of([(article if i < 5 else prose(100 + i, 40), "en", "a") for i in range(30)])
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    assert [r.doc_id for r in docs.where(docs.text == article).collect()] == [0] and docs.count() == 26


def test_stages_keep_the_columns_of_documents(spark, docs_of, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (docs_of([]), docs_of(["one", None])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, str(tmp_path)).schema.simpleString() == docs.schema.simpleString()
            assert stage(spark, docs, str(tmp_path)).count() == docs.count()
