"""Near-duplicate documents by Order MinHash, verified by aligning their word shingles.

A sketch keeps the least few shingles of a text under one random order of all shingles, in the order in which they
stand in the text. So texts agree on a sketch only if they share those shingles and have not moved them about, which
follows edit similarity more closely than plain MinHash does.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import hashing
from panelkit.llm.components import components
from panelkit.llm.corpus import documents, map_rows
from panelkit.sources.storage import compact, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches per text, and shingles per sketch. Texts of similarity s share a sketch with a chance of about s**3, so
#: at 0.8 all sixteen fail to meet once in 80,000 pairs.
SKETCHES = 16
KEPT = 3
#: Bits of the parity map of a text's shingles, and texts of a bucket that one task compares with as many others.
PARITY_BITS = 1024
BLOCK = 4096
#: Bits of the map of documents named in pairs: 8 MB.
NAMED_BITS = 1 << 26
_ORDERS = np.random.default_rng(20_240_501).integers(1, 2**63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words, in text order; the n-th repeat of a run has a hash of its own.

    A text of fewer words has one shingle with all of them, and a text without words has none.
    """
    words, _ = hashing.words((text or "").lower())
    if not len(words):
        return words
    sums = hashing.prefix_sums(words)
    runs = hashing.mix(hashing.windows(sums, min(width, len(words))))
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    if not first.all():
        start = np.maximum.accumulate(np.where(first, np.arange(len(runs)), 0))
        runs[order] = hashing.mix(ranked + (np.arange(len(runs)) - start).astype(np.uint64))
    return runs


def sketches(runs: np.ndarray) -> np.ndarray:
    """One key for each sketch."""
    keys = np.empty(SKETCHES, np.uint64)
    together = max(1, (1 << 18) // len(runs))
    for i in range(0, SKETCHES, together):
        ranks = runs * _ORDERS[i : i + together, None]
        kept = min(KEPT, len(runs))
        places = np.argpartition(ranks, kept - 1, axis=1)[:, :kept] if kept < len(runs) else np.tile(np.arange(kept), (len(ranks), 1))
        places.sort(axis=1)
        key = _ORDERS[i : i + together].copy()
        for column in places.T:
            key = hashing.mix(key + runs[column])
        keys[i : i + together] = key
    return keys


def parities(runs: np.ndarray) -> bytes:
    """For each of ``PARITY_BITS`` classes of shingles, whether the text has an odd number of them.

    Each shingle that only one of two texts has changes one bit, so the maps differ in no more bits than there are such
    shingles.
    """
    classes = (runs >> np.uint64(32)).astype(np.int64) % PARITY_BITS
    return np.packbits(np.bincount(classes, minlength=PARITY_BITS) & 1 == 1).tobytes()


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles matched by the best alignment, divided by all shingles of both texts; 0 if that is below ``least``.

    At that similarity, no matched pair is further from the diagonal than the longer text has unmatched shingles, which
    bounds the band. As shingles are distinct within a text, the best alignment is the longest run of shared ones that
    stand in the same order.
    """
    needed = int(np.ceil(least * (len(a) + len(b)) / (1 + least) - 1e-9))
    band = max(len(a), len(b)) - needed
    if not len(a) or min(len(a), len(b)) < needed:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    if len(i) < needed:
        return 0.0
    j = j[np.argsort(i)]
    matched = len(j)
    if (np.diff(j) < 0).any():
        ends: list[int] = []
        for x in j.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        matched = len(ends)
    return matched / (len(a) + len(b) - matched) if matched >= needed else 0.0


def _signed(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def near_duplicates(docs: DataFrame, similar: float = SIMILARITY, width: int = SHINGLE_WORDS) -> DataFrame:
    """The group of every document of ``docs(doc_id, text)``: doc_id and class_id, the group's least doc_id.

    Two texts are linked if an alignment matches at least the share ``similar`` of their shingles of ``width`` words;
    groups are connected by links. Case and blanks make no difference. Texts without words, null ones included, are
    copies of each other. Candidates share a sketch. Each text is compared with two leaders of its buckets first, then
    with the bucket's most typical text; those that are still in different groups are then compared with each other,
    unless their parity maps rule a link out.
    There is one row per distinct id; a null id forms a group of its own.
    """

    def sketch(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            runs = shingles(text, width)
            if len(runs):
                whole = hashing.mix(np.array([np.bitwise_xor.reduce(hashing.mix(runs + np.arange(len(runs)).astype(np.uint64)))]))
                yield doc_id, _signed(whole)[0], len(runs), _signed(sketches(runs)), parities(runs)
            else:
                yield doc_id, 0, 0, [], b""

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketched = materialize(map_rows(docs, sketch, "doc_id bigint, copy bigint, n int, keys array<bigint>, parity binary"))
    content = [F.first(c).alias(c) for c in ("n", "keys", "parity")]
    texts = compact(sketched.where("doc_id is not null").groupBy("copy").agg(F.min("doc_id").alias("id"), *content), BLOCK)
    buckets = texts.select("id", "n", F.explode("keys").alias("key"))
    member = F.struct("id", "n")
    leaders = (
        buckets.groupBy("key")
        .agg(F.min(member).alias("one"), F.min(F.struct(F.xxhash64("id"), *["id", "n"])).alias("two"), F.count("*").alias("size"))
        .where("size > 1")
        .select("key", "size", F.explode(F.array("one", F.struct("two.id", "two.n"))).alias("leader"))
    )
    close = F.least("n", "leader.n") >= similar * F.greatest("n", "leader.n")
    led = buckets.join(leaders, "key").where((F.col("id") != F.col("leader.id")) & close).groupBy("id")
    # A text is in up to 16 buckets. Two leaders will do: what they leave apart is compared below.
    two = F.array(F.max(F.struct("size", "leader.id"))["id"], F.min("leader.id"))
    pairs = led.agg(F.explode(F.array_distinct(two)).alias("leader"))
    pairs = pairs.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    groups = components(_verified(pairs, docs, similar, width))
    for typical in (True, False):
        links = _verified(_apart(texts, groups, similar, typical), docs, similar, width)
        # A group's links to its least text connect it as well as all that were found.
        groups = components(links.union(groups.select("node", "least")))
    named = texts.select("copy", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("copy", F.coalesce("least", "id").alias("class_id"))
    ids = sketched.select("doc_id", "copy").distinct()
    return ids.join(named, "copy", "left").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id")).distinct()


def _apart(texts: DataFrame, groups: DataFrame, similar: float, typical: bool, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) of texts that share a sketch, are in different ``groups(node, least)`` and may be similar enough.

    Large buckets are cut into blocks, and each two blocks are compared in one task. With ``typical``, only the text
    whose parity map is closest to that of the majority is compared with the others: copies that were changed in
    different places resemble their original more than each other.
    """
    grouped = texts.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("least", F.coalesce("least", "id"))
    buckets = grouped.select("id", "least", F.explode("keys").alias("key"))
    split = buckets.groupBy("key").agg(F.count("*").alias("size"), F.min("least").alias("low"), F.max("least").alias("high"))
    split = split.where("low != high").select("key", F.ceil(F.col("size") / block).alias("blocks"))
    members = buckets.join(split, "key").withColumn("mine", F.pmod(F.xxhash64("id"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    task = ["key", "one", "two"]
    members = members.select("key", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"), "mine", "id", "least")
    members = members.join(texts.select("id", "n", "parity"), "id").select(*task, "mine", "id", "least", "n", "parity")

    def compare(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (_, one, two), group in groupby(rows, lambda row: row[:3]):
            _, _, _, mine, ids, least, n, parity = zip(*group, strict=True)
            mine, ids, least, n = (np.array(c, np.int64) for c in (mine, ids, least, n))
            parity = np.frombuffer(b"".join(parity), np.uint64).reshape(len(ids), -1)
            labels, sizes = np.unique(least, return_counts=True)
            # Any pair to compare has a text outside the largest group.
            chosen = np.flatnonzero(least != labels[sizes.argmax()])
            if typical:
                majority = np.packbits(np.unpackbits(parity.view(np.uint8), axis=1).mean(axis=0) > 0.5).view(np.uint64)
                chosen = [np.bitwise_count(parity ^ majority).sum(axis=1).argmin()]
            for i in chosen:
                total = n + n[i]
                unmatched = total - 2 * np.ceil(similar * total / (1 + similar) - 1e-9)
                wanted = (least != least[i]) & (np.abs(n - n[i]) <= unmatched)
                if one != two and not typical:
                    wanted &= mine != mine[i]
                at = np.flatnonzero(wanted)
                at = at[np.bitwise_count(parity[at] ^ parity[i]).sum(axis=1) <= unmatched[at]]
                for other in ids[at].tolist():
                    yield min(int(ids[i]), other), max(int(ids[i]), other)

    return map_rows(members.repartition(*task).sortWithinPartitions(*task), compare, "a bigint, b bigint").distinct()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those of each group but the one with the least doc_id.

    Of rows with the same doc_id and text, one is kept.
    """
    others = near_duplicates(docs).where("class_id != doc_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def _named(docs: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows of ``docs`` whose id may be in a column of ``ids``, found without moving ``docs``.

    The ids set bits of a map of ``NAMED_BITS``, which goes to every task. A few other rows share a bit with one of them.
    """

    def slot(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(NAMED_BITS)) + 1

    bits = ids.select(F.bitmap_bucket_number(slot(column)).alias("bucket"), F.bitmap_bit_position(slot(column)).alias("bit"))
    # Dealt by bucket first, as each task would otherwise make maps of its own.
    maps = bits.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    at = F.bitmap_bit_position(slot("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(maps), F.bitmap_bucket_number(slot("doc_id")) == F.col("bucket"))
    return found.where(F.call_function("getbit", byte, (at % 8).cast("int")) == 1).select(docs.columns)


def _verified(pairs: DataFrame, docs: DataFrame, similar: float, width: int) -> DataFrame:
    """The pairs (a, b) of documents that are similar enough; only texts named in a pair are moved."""

    def verify(rows: Iterable[tuple]) -> Iterator[tuple]:
        remembered = lru_cache(64)(lambda text: shingles(text, width))
        for a, b, one, other in rows:
            if similarity(remembered(one), shingles(other, width), similar) > 0:
                yield a, b

    pairs = compact(pairs)
    one = _named(docs, pairs, "a").select(F.col("doc_id").alias("a"), F.col("text").alias("one"))
    other = _named(docs, pairs, "b").select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    both = pairs.join(other, "b").join(one, "a").select("a", "b", "one", "other")
    return map_rows(both, verify, "a bigint, b bigint")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, root))
