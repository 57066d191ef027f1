"""Finding benchmark passages in documents, with edits, by counting shared character q-grams.

If a part of a document lies within k edits of a passage of m characters, the two share at least m + 1 - q - k*q of
the passage's q-grams, all on diagonals (position in the document minus position in the passage) no more than k apart.
So shared q-grams are counted in overlapping bands of diagonals, and only regions that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import hashing
from panelkit.llm.corpus import documents, keep_texts, map_rows

Q = 8
#: Edits allowed for each character of a passage.
ERROR_RATE = 0.1
#: Longer benchmark texts are cut into overlapping passages of this length, so that a part of one is found too.
PASSAGE = 240
#: Shorter benchmark texts are left out: they occur by chance.
MIN_CHARACTERS = 40
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARACTERS = 4_000_000
#: q-grams in more passages than this are not counted where a passage has enough others.
COMMON = 20
_FILTER_BITS = 24
#: Stands for what lies beyond the ends of a document: no character has this code.
_OUTSIDE = np.uint32(0xFFFFFFFF)


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def edits(passage: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """The fewest edits between the passage and any part of the region, and where such a part ends.

    The region is one band of diagonals: row by row, only its cells are computed. It must be longer than the passage
    by as many characters as the band has further diagonals.
    """
    width = len(region) - len(passage) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, code in enumerate(passage):
        new = row + (region[i : i + width] != code)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    best = int(row.argmin())
    return int(row[best]), best + len(passage)


class Passages:
    """An index of the q-grams of benchmark passages."""

    def __init__(self, items: Iterable[tuple[int, str]], q: int, error_rate: float, passage: int):
        self.q, self.items, self.codes = q, [], []
        for item_id, text in items:
            codes = codes_of(text.lower())
            last = max(0, len(codes) - passage)
            for start in sorted({*range(0, last, passage // 2), last}):
                self.items.append(item_id)
                self.codes.append(codes[start : start + passage])
        lengths = np.array([len(c) for c in self.codes], np.int64)
        # At least one shared q-gram must remain to be counted, which limits the edits in short passages.
        self.budget = np.minimum((lengths * error_rate).astype(np.int64), (lengths - q) // q)
        grams = [hashing.windows(hashing.prefix_sums(c), q) for c in self.codes]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams])
        every = np.concatenate(grams)
        _, group, sizes = np.unique(every, return_inverse=True, return_counts=True)
        rare = sizes[group] <= COMMON
        # Edits spoil at most budget * q of any choice of a passage's q-grams, so the bound holds for the rare ones too.
        rare_bound = np.bincount(owner, rare, len(grams)).astype(np.int64) - self.budget * q
        use = rare | (rare_bound < 1)[owner]
        self.bound = np.where(rare_bound >= 1, rare_bound, lengths + 1 - q - self.budget * q)
        order = np.argsort(every[use], kind="stable")
        self.owner, self.offset = owner[use][order], offset[use][order]
        self.grams, self.first, self.sizes = np.unique(every[use][order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._slots(self.grams)] = True

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(passage, first diagonal) of every band that shares enough q-grams."""
        grams = hashing.windows(hashing.prefix_sums(codes), self.q)
        at = np.flatnonzero(self.filter[self._slots(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        if not len(at):
            return
        sizes = self.sizes[found]
        posting = np.repeat(self.first[found] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owner = self.owner[posting]
        step = self.budget[owner] + 1
        band = (np.repeat(at, sizes) - self.offset[posting]) // step
        # A band is two steps wide, so each diagonal lies in two bands.
        keys = np.concatenate([band, band - 1]) + (np.int64(1) << 31) + (np.concatenate([owner, owner]) << 32)
        keys, counts = np.unique(keys, return_counts=True)
        owner, band = keys >> 32, (keys & 0xFFFFFFFF) - (1 << 31)
        enough = counts >= self.bound[owner]
        yield from zip(owner[enough].tolist(), (band * (self.budget[owner] + 1))[enough].tolist(), strict=True)

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of the closest region of the text for each benchmark text found in it."""
        codes = codes_of(text.lower())
        best: dict[int, tuple[int, int, int]] = {}
        if len(codes) >= self.q and len(self.grams):
            for passage, diagonal in self.regions(codes):
                item, budget, length = self.items[passage], int(self.budget[passage]), len(self.codes[passage])
                low = diagonal - budget
                high = diagonal + length + 3 * budget + 2
                # Near the ends of a document the band must be as wide as elsewhere.
                region = np.full(high - low, _OUTSIDE)
                inside = codes[max(0, low) : high]
                region[max(0, -low) :][: len(inside)] = inside
                cost, end = edits(self.codes[passage], region)
                if cost <= budget:
                    end = min(low + end, len(codes))
                    best[item] = min(best.get(item, (cost, end, end)), (cost, max(0, end - length), end))
        return [(item, start, end, cost) for item, (cost, start, end) in best.items()]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    q: int = Q,
    error_rate: float = ERROR_RATE,
    passage: int = PASSAGE,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Benchmark texts found in whole texts of ``docs(doc_id, text)``: doc_id, item_id, start, end and edits.

    ``benchmark(item_id, text)`` is searched for in blocks of bounded size, each in one pass over the documents. Upper
    and lower case count as equal. A row stands for one benchmark text in one document, with the place of its closest
    passage. Null texts, and benchmark texts under ``MIN_CHARACTERS``, match nothing.
    """
    schema = "doc_id bigint, item_id bigint, start int, end int, edits int"
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    found = [map_rows(texts, _searcher(p), schema) for p in indexes(benchmark, q, error_rate, passage, block_characters)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def indexes(
    benchmark: DataFrame,
    q: int = Q,
    error_rate: float = ERROR_RATE,
    passage: int = PASSAGE,
    block_characters: int = BLOCK_CHARACTERS,
) -> Iterator[Passages]:
    """Indexes of all benchmark texts, each of about ``block_characters`` at most."""
    items = benchmark.select("item_id", "text").where(F.length("text") >= MIN_CHARACTERS).distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_characters)
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if mine:
            yield Passages([(r.item_id, r.text) for r in mine], q, error_rate, passage)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    for passages in indexes(benchmark):
        docs = keep_texts(docs, _free_of(passages))
    return docs


def _free_of(passages: Passages) -> Callable[[str], bool]:
    return lambda text: not passages.search(text)


def _searcher(passages: Passages):
    def rows(texts: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in texts:
            for hit in passages.search(text or ""):
                yield doc_id, *hit

    return rows


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark text, or a long passage of one, with the text's id and place."""
    return find_passages(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
