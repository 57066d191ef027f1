"""Removing passages that occur more than once, byte for byte, anywhere in the corpus.

A depth-limited radix sort of all suffixes groups them by their first ``length`` bytes; the groups of two or more are
the repeated windows. It goes digit by digit from the most significant one, and a suffix that is alone under the
digits so far is finished. The first digit is chosen so that neighbours share it: a window's least hashed part of
``DIGIT`` bytes, the leftmost if several are equal. Equal windows have equal digits in equal places, and windows that
start side by side mostly have the same one, so a single row stands for the whole run of them. The second digit is the
text that the run spans, and only runs that still have company without being equal are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import hashing
from panelkit.llm.corpus import documents, map_rows, stored

LENGTH = 200
DIGIT = 32
#: Different runs under one first digit up to which one task compares them; the windows of more are dealt out as rows.
TOGETHER = 20_000
#: Bits of a position that decide between equal hashes.
_PLACE = np.uint64((1 << 28) - 1)

RUN = "key bigint, span bigint, mark bigint, start int, n int"


def runs(text: bytes, length: int, digit: int) -> tuple[np.ndarray, ...]:
    """First digit, hash of the spanned text, start and number of windows of every run of a text."""
    sums = hashing.prefix_sums(np.frombuffer(text, np.uint8))
    parts = hashing.mix(hashing.windows(sums, digit))
    least = (parts & ~_PLACE) | (np.arange(len(parts), dtype=np.uint64) & _PLACE)
    width, wanted = 1, length - digit + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    sizes = np.diff(np.append(starts, len(place)))
    # A position of more than 28 bits is found again from the start of its run.
    at = starts + ((place[starts] - starts) & int(_PLACE))
    spans = hashing.mix(hashing.slices(sums, starts, starts + sizes - 1 + length) + (at - starts).astype(np.uint64))
    return parts[at].view(np.int64), spans.view(np.int64), starts, sizes


def _runs_of(length: int, digit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        names = [part.split()[0] for part in RUN.split(", ")]
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                text = batch["text"][i].as_py().encode("utf-8", "replace")
                if len(text) >= length:
                    keys, spans, starts, sizes = runs(text, length, digit)
                    held.append([keys, spans, np.full(len(keys), batch["mark"][i].as_py()), starts, sizes])
                    size += len(keys)
                if held and (size > 100_000 or i == batch.num_rows - 1):
                    columns = [
                        pa.concat_arrays([pa.array(part, kind) for part in column])
                        for column, kind in zip(zip(*held, strict=True), types, strict=True)
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    held, size = [], 0

    return run


def _ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _windows(text: bytes, length: int) -> np.ndarray:
    return hashing.windows(hashing.prefix_sums(np.frombuffer(text, np.uint8)), length)


def _compared(length: int):
    def compare(runs: pa.Table) -> pa.Table:
        """Which windows of the runs of one first digit occur in another of them."""
        hashes = [_windows(text, length) for text in runs["text"].to_pylist()]
        _, group, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        flags = np.split(counts[group] > 1, np.cumsum([len(h) for h in hashes])[:-1])
        key = runs["key"][0].as_py()
        rows = [(key, span, *r) for span, f in zip(runs["span"].to_pylist(), flags, strict=True) for r in _ranges(f)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("key", "span", "low", "high"), columns, types)})

    return compare


def shared_runs(texts: DataFrame, length: int, digit: int) -> DataFrame:
    """The runs of ``texts(mark, text)`` whose first digit another run has too."""
    every = texts.mapInArrow(_runs_of(length, digit), RUN)
    company = every.groupBy("key").agg(F.count("*").alias("runs")).where("runs > 1")
    return every.join(company, "key", "left_semi")


def repeated_windows(shared: DataFrame, dealt: DataFrame, length: int, together: int) -> DataFrame:
    """Ranges of the starts of repeated windows: (of, low, high), ``high`` exclusive, with ``of`` the text's mark."""
    first = F.min(F.struct("mark", "start", "n")).alias("first")
    spans = shared.groupBy("key", "span").agg(F.count("*").alias("copies"), first)
    variants = spans.groupBy("key").agg(F.count("*").alias("variants")).where("variants > 1")
    unequal = spans.join(variants, "key").select("key", "span", "variants", "first.*")
    part = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("n") + length - 1)
    texts = unequal.withColumnRenamed("mark", "of").join(dealt, F.col("of") == F.col("mark"))
    texts = texts.select("key", "span", "variants", part.alias("text"), "doc_id")
    ranges = "key bigint, span bigint, low int, high int"
    few = texts.where(F.col("variants") <= together).groupBy("key").applyInArrow(_compared(length), ranges)

    def windows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, span, text, _ in rows:
            for at, window in enumerate(_windows(bytes(text), length).view(np.int64).tolist()):
                yield key, span, at, window

    rows = texts.where(F.col("variants") > together).select("key", "span", "text", "doc_id")
    rows = map_rows(rows, windows, "key bigint, span bigint, low int, window bigint")
    again = rows.groupBy("key", "window").agg(F.count("*").alias("times")).where("times > 1")
    many = rows.join(again, ["key", "window"], "left_semi").select("key", "span", "low", (F.col("low") + 1).alias("high"))
    copied = spans.where("copies > 1").select("key", "span", F.lit(0).alias("low"), F.col("first.n").alias("high"))
    found = copied.union(few).union(many)
    return shared.join(found, ["key", "span"]).select(
        F.col("mark").alias("of"), (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH, digit: int = DIGIT, together: int = TOGETHER) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` without the bytes of passages that stand elsewhere too.

    Texts are taken as UTF-8. A byte goes if a string of ``length`` bytes around it also starts anywhere else, in the
    same text or another; all copies lose it. Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the remaining bytes, which may begin or end inside a character. A null text counts as empty. Repeated rows
    are copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    doc_id = F.col("doc_id").cast("bigint")
    texts = docs.select(doc_id.alias("doc_id"), F.xxhash64(doc_id, text).alias("mark"), text.alias("text"))
    shared = stored(shared_runs(texts.select("mark", "text"), length, digit))
    # Every branch reads the same columns of the texts in the same partitions, so that Spark shuffles them once.
    dealt = texts.repartition("mark")
    found = repeated_windows(shared, dealt, length, together)
    found = found.groupBy("of").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    joined = dealt.join(found, F.col("of") == F.col("mark"), "left")

    def cut(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, whole, ranges in rows:
            data, out, end, n = whole.encode("utf-8", "replace"), [], 0, 0
            for low, high in sorted((r["low"], r["high"]) for r in ranges or ()):
                if low > end or not n:
                    out.append(data[end:low])
                    n += 1
                end = max(end, high - 1 + length)
            out.append(data[end:])
            kept = b"".join(out)
            yield doc_id, len(data), len(data) - len(kept), n, kept

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return map_rows(joined.select("doc_id", "text", "ranges"), cut, schema, out_rows=512)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that stand elsewhere too."""
    found = remove_repeats(documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
