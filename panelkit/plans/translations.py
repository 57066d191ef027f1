"""Free-text answers given in another language, and the translations that come back for them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.plans.tables import table
from panelkit.sources import sinks
from panelkit.sources.storage import materialize

TRANSLATED_LANGUAGE = "Welsh"
TEXT_COLUMNS = ("free_text_comment", "work_main_job_title", "work_main_job_role")


def _texts(visits: DataFrame) -> DataFrame:
    return visits.where(F.col("response_language") == TRANSLATED_LANGUAGE).select("visit_id", *TEXT_COLUMNS).distinct()


def _newest() -> Column:
    """The translation returned last, of several the greatest; NULL if none was returned."""
    row = F.struct("returned_datetime", "new_value")
    return F.max(F.when(F.col("new_value").isNotNull(), row))["new_value"]


def with_translations(visits: DataFrame, translations: DataFrame) -> DataFrame:
    """Visits in the translated language with ``sent``: what is known of each text, as (column, old text, new text)."""
    known = translations.where(F.col("target_column_name").isin(*TEXT_COLUMNS) & F.col("old_value").isNotNull())
    known = known.groupBy("visit_id", "target_column_name", "old_value").agg(_newest().alias("new_value"))
    sent = F.collect_list(F.struct("target_column_name", "old_value", "new_value")).alias("sent")
    return _texts(visits).join(known.groupBy("visit_id").agg(sent), "visit_id", "left")


def _match(column: str) -> Column:
    """What was sent of a cell as it is now; NULL if nothing was."""
    same = F.filter("sent", lambda s: (s["target_column_name"] == column) & (s["old_value"] == F.col(column)))
    return F.get(same, F.lit(0))


def _count(conditions: list[Column]) -> Column:
    return sum((F.coalesce(c, F.lit(False)).cast("int") for c in conditions), F.lit(0))


def apply_translations(spark: SparkSession, root: str) -> DataFrame:
    """Answers with their returned translations, and how many texts are translated, waiting and not yet sent."""
    df = with_translations(table(spark, root, "visits"), table(spark, root, "translations"))
    df = df.withColumns({f"{c}_match": _match(c) for c in TEXT_COLUMNS})
    matches = {c: F.col(f"{c}_match") for c in TEXT_COLUMNS}
    return df.select(
        "visit_id",
        *(F.coalesce(m["new_value"], F.col(c)).alias(c) for c, m in matches.items()),
        _count([m["new_value"].isNotNull() for m in matches.values()]).alias("n_translated"),
        _count([m.isNotNull() & m["new_value"].isNull() for m in matches.values()]).alias("n_waiting"),
        _count([m.isNull() & F.col(c).isNotNull() for c, m in matches.items()]).alias("n_unsent"),
    )


def unsent_texts(visits: DataFrame, translations: DataFrame) -> DataFrame:
    """Texts that were not sent for translation as they are now: (visit_id, target_column_name, old_value)."""
    cells = [F.struct(F.lit(c).alias("target_column_name"), F.col(c).alias("old_value"), _match(c).alias("match")) for c in TEXT_COLUMNS]
    rows = with_translations(visits, translations).select("visit_id", F.explode(F.array(*cells)).alias("cell"))
    unsent = rows.where(F.col("cell.old_value").isNotNull() & F.col("cell.match").isNull())
    return unsent.select("visit_id", "cell.target_column_name", "cell.old_value")


def write_translations(spark: SparkSession, root: str, out: str) -> None:
    """Write the translated answers, and the list of texts to send for translation."""
    sinks.write_table(apply_translations(spark, root), os.path.join(out, "translated"))
    worklist = unsent_texts(table(spark, root, "visits"), table(spark, root, "translations"))
    sinks.write_table(worklist, os.path.join(out, "to_translate"))


#: A word, for finding phrases: letters with their combining marks, and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Runs of up to this many words, of as many such runs, and so on are compared as one when looking for phrases.
FAN = 8


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def phrase_table(translations: DataFrame) -> DataFrame:
    """Phrases translated before, by their words: (words, new_value)."""
    known = translations.where(F.col("new_value").isNotNull()).withColumn("words", _words(F.col("old_value")))
    return known.where(F.size("words") > 0).groupBy("words").agg(_newest().alias("new_value"))


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _runs(rows: DataFrame, levels: int) -> DataFrame:
    """The words of ``rows(id, words)``: (id, at, word, runs0, runs1, ...).

    Item ``d - 1`` of ``runs<level>`` stands for the ``d * FAN**level`` words from ``at`` on; it is NULL if there are fewer.
    """
    order = Window.partitionBy("id").orderBy("at")
    out = rows.select("id", F.posexplode("words").alias("at", "word")).withColumn("run", _digest(F.col("word")))
    for level in range(levels):
        following = [F.lead("run", d * FAN**level).over(order) for d in range(FAN)]
        out = out.withColumn("following", F.array(*following))
        runs = [_digest(*(F.col("following")[i] for i in range(d + 1))) for d in range(FAN)]
        out = out.withColumn(f"runs{level}", F.array(*runs)).withColumn("run", F.col(f"runs{level}")[FAN - 1])
    return out.drop("run", "following")


def _beginnings(phrases: DataFrame, levels: int) -> DataFrame:
    """Beginnings of phrases by which longer ones are found: (key, best), with the longest phrase that each begins with.

    A phrase of 83 words is found by its first 64, 80 and 83 words if ``FAN`` is 8. The key lists the runs in between.
    """
    phrases = phrases.withColumns({"id": _digest(F.array_join("words", " ")), "n": F.size("words")})
    order = Window.partitionBy("id").orderBy("at")
    words = _runs(phrases, levels).join(phrases.select("id", "n", "new_value"), "id")
    # The words so far, each with its place.
    so_far = [F.bit_xor(F.xxhash64(*pair)).over(order) for pair in (("at", "word"), ("word", "at"))]
    words = materialize(words.withColumn("so_far", F.struct(*so_far)))
    whole = words.where(F.col("at") == F.col("n") - 1).select("so_far", F.struct("n", "new_value").alias("whole"))
    longest = F.last("whole", ignorenulls=True).over(order)
    best = words.select("id", "at", "so_far").join(whole, "so_far", "left").select("id", (F.col("at") + 1).alias("end"), longest.alias("best"))
    steps = []
    for level in range(levels):
        d = F.floor(F.col("n") / FAN**level).cast("int") % FAN
        step = F.struct((F.col("at") + d * FAN**level).alias("end"), F.get(f"runs{level}", d - 1).alias("run"))
        steps.append(F.when((d > 0) & (F.col("at") == F.col("n") - F.col("n") % FAN ** (level + 1)), step))
    path = words.select("id", "at", F.coalesce(*steps).alias("step")).where("step is not null")
    path = path.select("id", "step.end", F.collect_list("step.run").over(order).alias("key"))
    return path.join(best, ["id", "end"]).groupBy("key").agg(F.first("best").alias("best"))


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The longest phrase that begins at each word: (raw_text, found), with an array of (at, n, new_value) in order.

    From each word on, the text is compared with beginnings of phrases: first in steps of many words, then of fewer. So the
    cost grows with the number of words and the logarithm of the longest phrase, not with the number of phrases.
    """
    longest, levels = phrases.agg(F.max(F.size("words"))).first()[0] or 0, 1
    while FAN**levels <= longest:
        levels += 1
    beginnings = materialize(_beginnings(phrases, levels))
    texts = texts.select("raw_text", _digest(F.col("raw_text")).alias("id"))
    words = materialize(_runs(texts.select("id", _words(F.col("raw_text")).alias("words")), levels).drop("word"))
    none = [F.lit(None).cast(beginnings.schema[c].dataType).alias(c) for c in ("key", "best")]
    reached = words.select("id", "at", F.col("at").alias("end"), *none)
    for level in reversed(range(levels)):
        runs = words.select("id", F.col("at").alias("end"), F.posexplode(F.slice(f"runs{level}", 1, FAN - 1)).alias("d", "run"))
        further = reached.drop("best").join(runs.where("run is not null"), ["id", "end"])
        key = F.array_append(F.coalesce("key", F.array().cast(beginnings.schema["key"].dataType)), F.col("run"))
        further = further.select("id", "at", (F.col("end") + (F.col("d") + 1) * FAN**level).alias("end"), key.alias("key"))
        reached = reached.union(further.join(beginnings, "key").select(reached.columns))
        reached = reached.groupBy("id", "at").agg(F.max(F.struct("end", "key", "best")).alias("last")).select("id", "at", "last.*")
    found = F.array_sort(F.collect_list(F.struct("at", "best.n", "best.new_value"))).alias("found")
    return texts.join(reached.where("best is not null").groupBy("id").agg(found), "id").select("raw_text", "found")


def replace_found(text: Column, found: Column) -> tuple[Column, Column]:
    """The text with phrases replaced from left to right, and how many were; ``found`` as ``find_phrases`` gives it."""
    pieces = F.split(text, rf"(?<={WORD[:-1]})(?!{WORD[:-1]})", -1)  # each word with what stands before it, and the rest
    start = F.struct(pieces.alias("pieces"), F.lit(0).alias("end"), F.array().cast("array<string>").alias("done"))

    def take(state: Column, phrase: Column) -> Column:
        kept = F.array_join(F.slice(state["pieces"], state["end"] + 1, phrase["at"] - state["end"]), "")
        before = F.regexp_extract(F.get(state["pieces"], phrase["at"]), rf"^[^{WORD[1:-2]}]*", 0)
        done = F.array_append(state["done"], F.concat(kept, before, phrase["new_value"]))
        taken = F.struct(state["pieces"].alias("pieces"), (phrase["at"] + phrase["n"]).alias("end"), done.alias("done"))
        return F.when(state["end"] <= phrase["at"], taken).otherwise(state)

    def finish(state: Column) -> Column:
        rest = F.slice(state["pieces"], state["end"] + 1, F.size(state["pieces"]))
        return F.struct(F.array_join(F.concat(state["done"], rest), "").alias("new_text"), F.size(state["done"]).alias("n"))

    replaced = F.aggregate(found, start, take, finish)
    return replaced["new_text"], replaced["n"]


def replace_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Answers in the translated language with every phrase replaced that has been translated before."""
    visits = table(spark, root, "visits").where(F.col("response_language") == TRANSLATED_LANGUAGE)
    texts = visits.select(F.explode(F.array(*TEXT_COLUMNS)).alias("raw_text")).where(F.col("raw_text").isNotNull()).distinct()
    found = find_phrases(texts, phrase_table(table(spark, root, "translations")))
    new_text, n = replace_found(F.col("raw_text"), F.col("found"))
    out = texts.join(found, "raw_text", "left")
    return out.select("raw_text", F.coalesce(new_text, "raw_text").alias("new_text"), F.coalesce(n, F.lit(0)).alias("n_replaced"))
