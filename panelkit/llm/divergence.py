"""How far the sources of each language differ in their use of words.

A first pass over the texts counts exactly in how many documents each term stands, and only terms in enough of them are
kept. The kept terms of a language are dealt into shards, and each shard gets a minimal perfect hash, which gives every term
a number of its own without gaps. The second pass knows these tables: it looks up the distinct terms of a few documents at a
time, compares them with the stored ones, and adds their counts to a dense array for each source.

The tables that every task holds are bounded: they take the terms of most documents, up to a fixed number. Any rarer terms
are counted by a join instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.corpus import documents, stored

#: Documents of its language that a term must stand in.
LEAST_DOCUMENTS = 3
#: Terms of a source that are reported, those used most beyond the language's use first.
TOP_TERMS = 200
#: What shares of a source's words are counted in.
UNIT = 1_000_000_000
#: Terms in the tables that every task holds, and in one shard.
HASHED_TERMS, SHARD = 2_000_000, 20_000
#: Distinct terms and slots that a task holds before it gives its counts away.
HELD_TERMS, HELD_SLOTS = 300_000, 16_000_000
#: Shares (sources times terms) that are compared at once.
BLOCK = 4_000_000

#: Bytes of terms in lower case, all others as blanks: ASCII letters and every byte of other characters.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and characters beyond ASCII, only A to Z in lower case."""
    return text.translate(_LETTERS).split()


def _table(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def document_frequencies(texts: DataFrame) -> DataFrame:
    """In how many rows of ``texts(lang, source, text)`` each term stands: (lang, term, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def given() -> pa.RecordBatch:
            rows = [(lang, *item) for lang, counts in held.items() for item in counts.items()]
            lang, term, n = zip(*rows, strict=True) if rows else ((), (), ())
            held.clear()
            return _table({"lang": (lang, pa.string()), "term": (term, pa.binary()), "n": (n, pa.int64())})

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                held.setdefault(lang, Counter()).update(set(terms(text.as_py())))
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield given()
        yield given()

    partial = texts.mapInArrow(count, "lang string, term binary, n bigint")
    return partial.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def _hashes(items: list[bytes]) -> np.ndarray:
    """The hashes that Spark's ``xxhash64`` gives."""
    import xxhash

    return np.fromiter((xxhash.xxh64_intdigest(item, 42) for item in items), np.uint64, len(items))


def _slots(hashes: np.ndarray, seeds: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Slots of hashes under the seed of their bucket; a negative seed names the slot itself."""
    mixed = (hashes ^ (seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.where(seeds < 0, -1 - seeds, (mixed % np.asarray(size, np.uint64)).astype(np.int64))


def perfect_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of the buckets, and the slot of each hash: every number below their count, once.

    Buckets with many terms look for a seed that leads all of them to free slots first. Those with one take what is left.
    """
    n = len(hashes)
    bucket = (hashes % np.uint64(n // 4 + 1)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=n // 4 + 1)
    firsts = np.cumsum(sizes) - sizes
    seeds, slots, free = np.zeros(len(sizes), np.int64), np.zeros(n, np.int64), np.ones(n, bool)
    for b in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
        own, seed = order[firsts[b] : firsts[b] + sizes[b]], 0
        while True:
            tried = np.arange(seed, seed + 64)
            at = _slots(hashes[own][None, :], tried[:, None], n)
            ranked = np.sort(at, axis=1)
            good = np.flatnonzero(free[at].all(axis=1) & (np.diff(ranked, axis=1) > 0).all(axis=1))
            if len(good):
                seeds[b], slots[own] = tried[good[0]], at[good[0]]
                free[slots[own]] = False
                break
            seed += 64
    alone = np.flatnonzero(sizes == 1)
    slots[order[firsts[alone]]] = np.flatnonzero(free)
    seeds[alone] = -1 - np.flatnonzero(free)
    return seeds, slots


def _shards(kept: DataFrame, shard_terms: int) -> DataFrame:
    """A perfect hash for each shard of ``kept(lang, term)``: its seeds, and its terms in the order of their slots."""

    def build(shard: pa.Table) -> pa.Table:
        items = shard["term"].to_pylist()
        hashes = _hashes(items)
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("two terms of a shard have the same hash")
        seeds, slots = perfect_hash(hashes)
        ordered = pa.array([items[i] for i in np.argsort(slots)], pa.binary())
        return pa.table(
            {
                "lang": shard["lang"][:1],
                "shard": shard["shard"][:1],
                "shards": shard["shards"][:1],
                "seeds": pa.array([seeds], pa.list_(pa.int64())),
                "terms": pa.ListArray.from_arrays([0, len(ordered)], ordered),
            }
        )

    sizes = kept.groupBy("lang").agg(F.floor(F.count("*") / shard_terms + 1).alias("shards"))
    shard = F.shiftrightunsigned(F.xxhash64("term"), 33) % F.col("shards")
    dealt = kept.join(sizes, "lang").select("lang", "term", "shards", shard.alias("shard"))
    schema = "lang string, shard bigint, shards bigint, seeds array<bigint>, terms array<binary>"
    return dealt.groupBy("lang", "shard").applyInArrow(build, schema)


class Tables:
    """The perfect hashes of a language's shards, side by side."""

    def __init__(self, shards: pa.Table):
        places, n = shards["shard"].to_numpy(), shards["shards"][0].as_py()
        self.terms = pa.concat_arrays([part.flatten() for part in shards["terms"].chunks])
        self.seeds = np.concatenate([part.flatten().to_numpy() for part in shards["seeds"].chunks])
        self.sizes, self.buckets, self.starts, self.seed_starts = np.zeros((4, n), np.int64)
        for own, starts, column in ((self.sizes, self.starts, "terms"), (self.buckets, self.seed_starts, "seeds")):
            own[places] = lengths = pc.list_value_length(shards[column]).to_numpy()
            starts[places] = np.cumsum(lengths) - lengths

    def slots(self, items: list[bytes]) -> np.ndarray:
        """The slot of each term within the language, or -1 for those that are not stored."""
        hashes = _hashes(items)
        shard = ((hashes >> np.uint64(33)) % np.uint64(len(self.sizes))).astype(np.int64)
        # A shard without terms has no seeds either: any place will do, as its term is another one.
        bucket = (hashes % np.maximum(self.buckets[shard], 1).astype(np.uint64)).astype(np.int64)
        seeds = self.seeds[np.minimum(self.seed_starts[shard] + bucket, len(self.seeds) - 1)]
        slots = self.starts[shard] + _slots(hashes, seeds, np.maximum(self.sizes[shard], 1))
        slots = np.minimum(slots, len(self.terms) - 1)
        same = pc.equal(self.terms.take(pa.array(slots)), pa.array(items, pa.binary()))
        return np.where(same.to_numpy(zero_copy_only=False), slots, -1)


def recount(texts: DataFrame, kept: DataFrame, hashed_terms: int = HASHED_TERMS, shard_terms: int = SHARD) -> DataFrame:
    """Occurrences of the terms of ``kept(lang, term, n)`` in each source: (lang, source, term, n), none of them 0."""
    common, rare = kept, None
    if kept.count() > hashed_terms:
        common = stored(kept.orderBy(F.desc("n"), "lang", "term").limit(hashed_terms)).repartition("lang", "term")
        rare = kept.join(common, ["lang", "term"], "left_anti")
    shards = _shards(common, shard_terms).toArrow()
    langs = {lang: Tables(shards.filter(pc.equal(shards["lang"], lang))) for lang in shards["lang"].unique().to_pylist()}
    shared = texts.sparkSession.sparkContext.broadcast(langs)
    all_hashed = rare is None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, waiting, slots = shared.value, {}, {}

        def rows(group: tuple, items: pa.Array, n: np.ndarray, hashed: bool) -> pa.RecordBatch:
            columns = {c: (pa.repeat(v, len(n)), pa.string()) for c, v in zip(("lang", "source"), group, strict=True)}
            return _table(columns | {"term": (items, pa.binary()), "n": (n, pa.int64()), "hashed": ([hashed] * len(n), pa.bool_())})

        def look_up() -> Iterator[pa.RecordBatch]:
            for group, counts in waiting.items():
                items, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                at = tables[group[0]].slots(items) if group[0] in tables else np.full(len(n), -1)
                if (at >= 0).any():
                    own = slots.setdefault(group, np.zeros(len(tables[group[0]].terms), np.int64))
                    own[at[at >= 0]] += n[at >= 0]
                if not all_hashed and (at < 0).any():
                    yield rows(group, pa.array(items, pa.binary()).filter(pa.array(at < 0)), n[at < 0], False)
            waiting.clear()

        def given() -> Iterator[pa.RecordBatch]:
            for group, counts in slots.items():
                at = np.flatnonzero(counts)
                yield rows(group, tables[group[0]].terms.take(pa.array(at)), counts[at], True)
            slots.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
                waiting.setdefault((lang, source), Counter()).update(terms(text.as_py()))
                if sum(map(len, waiting.values())) > HELD_TERMS:
                    yield from look_up()
                    if sum(map(len, slots.values())) > HELD_SLOTS:
                        yield from given()
        yield from look_up()
        yield from given()

    found = texts.mapInArrow(count, "lang string, source string, term binary, n bigint, hashed boolean")
    found = found.groupBy("lang", "source", "term", "hashed").agg(F.sum("n").alias("n"))
    if rare is not None:
        found = found.where("hashed").union(found.where("not hashed").join(rare, ["lang", "term"], "left_semi").select(found.columns))
    return found.drop("hashed")


def _share(n: Column, total: Column) -> Column:
    """1 and the whole part of ``UNIT * (n + 1) / total``."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * UNIT, total.cast("decimal(20,0)")) + 1


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """As ``_share``, by long division in steps that fit 64 bits."""
    out, rest = np.zeros_like(n), n + 1
    for _ in range(3):
        out, rest = 1000 * out + rest * 1000 // total, rest * 1000 % total
    return out + 1


def source_pairs(counts: DataFrame, groups: DataFrame, block: int) -> DataFrame:
    """Divergence of each source from each other one of its language, over all terms: (lang, source, item, value).

    A source uses every term once more than counted. Blocks of terms are compared at a time, and their values added up.
    """
    parts = groups.groupBy("lang").agg(F.floor(F.count("*") * F.max("kept") / block + 1).alias("parts"))
    dealt = counts.join(parts, "lang").withColumn("part", F.pmod(F.xxhash64("term"), F.col("parts")))
    totals = groups.join(parts, "lang").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    totals = totals.select("lang", "part", "source", "total")

    def compare(counts: pa.Table, totals: pa.Table) -> pa.Table:
        names = totals["source"].combine_chunks()
        at = pc.index_in(counts["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)
        term = counts["term"].combine_chunks().dictionary_encode()
        n = np.zeros((len(names), len(term.dictionary)), np.int64)
        n[at.astype(np.int64), term.indices.to_numpy()] = counts["n"].to_numpy()
        shares = _shares(n, totals["total"].to_numpy()[:, None])
        values = np.array([((own - shares) ** 2 // shares).sum(axis=1) for own in shares])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = pa.repeat(totals["lang"][0], len(one))
        return pa.table({"lang": lang, "source": names.take(one), "item": names.take(other), "value": values[one, other]})

    pairs = dealt.select("lang", "part", "source", "term", "n").groupBy("lang", "part").cogroup(totals.groupBy("lang", "part"))
    pairs = pairs.applyInArrow(compare, "lang string, source string, item string, value bigint")
    return pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language does, and how far that diverges: (lang, source, item, value)."""
    whole = groups.groupBy("lang").agg((F.sum(F.col("total") - F.col("kept")) + F.max("kept")).alias("whole"))
    own, lang = F.col("own"), F.col("usual")
    in_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    rows = counts.withColumn("in_lang", in_lang).join(groups.join(whole, "lang"), ["lang", "source"])
    rows = rows.withColumn("own", _share(F.col("n"), F.col("total"))).withColumn("usual", _share(F.col("in_lang"), F.col("whole")))
    value = F.call_function("div", (own - lang) * (own - lang), lang)
    return rows.where(own > lang).select("lang", "source", F.col("term").cast("string").alias("item"), value.alias("value"))


def audit(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    hashed_terms: int = HASHED_TERMS,
    shard_terms: int = SHARD,
    block: int = BLOCK,
) -> DataFrame:
    """Compare the use of words between the sources of each language of ``docs(text, lang, source)``.

    Returns (lang, source, part, item, value, rank). In part ``pair`` the item is another source of the language; the
    value sums, over the language's terms, the squared difference of both sources' shares of a term over the other's share.
    In part ``term`` it is a term that the source uses more than the language does, with the same measure against the
    language, down to rank ``top_terms``. Shares are whole numbers of ``1 / UNIT``, and each term counts as used once
    more than it is, so that none is 0. Terms in fewer than ``least_documents`` rows of a language take no part.

    Nulls count as empty. A source without terms is compared like any other; one alone in its language has no pairs.
    Repeated rows count each time, other columns are ignored, and an empty table gives no rows.
    """
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text"))
    texts = docs.select(lang, source, text.cast("binary").alias("text"))
    kept = stored(document_frequencies(texts).where(F.col("n") >= least_documents))
    counts = stored(recount(texts, kept, hashed_terms, shard_terms))
    groups = texts.select("lang", "source").distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    groups = groups.join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").na.fill(0)
    groups = stored(groups.select("lang", "source", "kept", (F.col("n") + F.col("kept")).alias("total")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(counts, groups, block).withColumn("rank", F.row_number().over(order))
    top = typical_terms(counts, groups).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(top.withColumn("part", F.lit("term")).select(columns))


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and in which."""
    return audit(documents(spark, root))
