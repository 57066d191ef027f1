"""Dropping boilerplate lines: those that stand on too large a share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.corpus import documents
from panelkit.sources.storage import materialize

#: A line is boilerplate if it stands on more than this share of a site's pages, and on this many at least.
RATIO = 0.02
MIN_PAGES = 5
#: Rows of the table of boilerplate lines up to which it is broadcast; a larger one is joined by site and salt.
BROADCAST_ROWS = 200_000
SALTS = 64


def _keys(text: Column) -> Column:
    """A 64-bit key for each line of a text, blanks at its ends aside; an empty line has no key."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def boilerplate(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The boilerplate line keys of each site of ``docs(text, site)``: one row per site that has any.

    Pages with the same lines are copies of one text and count as one page, so that an article is not taken for
    boilerplate where it was copied. A line counts once per page. At most (mean lines per page) / ``ratio`` keys can pass for one site.
    """
    texts = docs.select("site", F.array_compact(_keys(F.col("text"))).alias("lines"))
    texts = texts.withColumn("copy", F.xxhash64("lines")).dropDuplicates(["site", "copy"])
    pages = texts.groupBy("site").agg(F.count("*").alias("pages"))
    lines = texts.select("site", F.explode(F.array_distinct("lines")).alias("line")).groupBy("site", "line").agg(F.count("*").alias("on"))
    common = lines.where(F.col("on") >= min_pages).join(pages, "site").where(F.col("on") > ratio * F.col("pages"))
    return common.groupBy("site").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(
    docs: DataFrame, site: Column, ratio: float = RATIO, min_pages: int = MIN_PAGES, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """``docs`` with the boilerplate lines of each page's site taken out of ``text``, and ``n_dropped``, how many.

    Every row of ``docs`` is kept, with its other columns; a page of nothing but boilerplate is left with an empty
    text. Pages whose site is null count as one site. A null text stays null. Empty lines are never dropped.
    """
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), F.col("text"), F.coalesce(site, F.lit("")).alias("site"))
    common = materialize(boilerplate(rows.select("text", "site"), ratio, min_pages))
    size = common.agg(F.sum(F.size("boilerplate"))).first()[0] or 0
    if size <= broadcast_rows:
        joined = rows.join(F.broadcast(common), "site", "left")
    else:  # each site's pages are dealt over several tasks, and its lines copied to each
        salted = common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = rows.withColumn("salt", F.pmod(F.xxhash64("text"), F.lit(SALTS)).cast("int"))
        joined = joined.join(salted, ["site", "salt"], "left")
    kept = F.filter(
        F.arrays_zip(F.split("text", "\n").alias("line"), _keys(F.col("text")).alias("key")),
        lambda x: x["key"].isNull() | ~F.array_contains(F.col("boilerplate"), x["key"]),
    )
    has_any = F.col("boilerplate").isNotNull() & F.arrays_overlap("boilerplate", _keys(F.col("text")))
    joined = joined.withColumn("kept", F.when(has_any, kept["line"]))
    dropped = F.size(F.split("text", "\n")) - F.size("kept")
    text = F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("text"))
    return joined.select(
        *[text.alias(n) if n == "text" else F.col("row")[n].alias(n) for n in names],
        F.coalesce(F.when(F.col("kept").isNotNull(), dropped), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def drop_site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats over many of its documents."""
    return drop_boilerplate(documents(spark, root).select("doc_id", "source", "text"), F.col("source"))
