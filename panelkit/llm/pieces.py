"""SentencePiece encoding and decoding as joins with the table of pieces.

Each distinct word is turned into a lattice: its substrings, joined to the pieces of the vocabulary. A fold over the
lattice's edges then chooses the pieces, and documents take the ids of their words.

The vocabulary is a byte-pair one, whose scores rank merges. The fold therefore applies edges by rank, each where it
joins exactly two neighbouring pieces. The path with the best sum of scores would be another segmentation than the one
that the vocabulary was trained with.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.corpus import documents, map_rows, slices, stored

BLANK = "▁"
_LETTER = r"\p{L}\p{N}\p{M}"
#: Words whose boundaries fit the 63 bits of a mask and that have no long run of blanks or symbols, in which a merge can make an
#: earlier one possible again. Other words are merged step by step.
SHORT = rf"^{BLANK}{{0,15}}[^{_LETTER}{BLANK}]{{0,8}}[{_LETTER}]{{0,36}}$"
#: Characters of text whose words are looked up together in one task.
GROUP_CHARACTERS = 2_000_000
#: Words that every task knows, and the characters of text from which the commonest are chosen. This saves work and
#: changes no result: any other word is encoded for the groups that have it.
COMMON_WORDS = 500_000
SAMPLE_CHARACTERS = 160_000_000
#: Tasks that encode the common words, about 10,000 each at most.
COMMON_PARTITIONS = 48
#: Groups of documents that share one encoding of a rarer word.
GROUPS_TOGETHER = 4096


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, with the rank of their merge (None for control and byte pieces), and the ids of single bytes."""

    pieces: list[str]
    ranks: list[float | None]
    byte_ids: list[int]

    @staticmethod
    def load(path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        return Vocabulary(
            [model.id_to_piece(i) for i in ids],
            [None if special[i] else -model.get_score(i) for i in ids],
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
        )

    def as_bytes(self) -> list[bytes]:
        """What each id stands for in a text; nothing for control pieces."""
        out = [b"" if r is None else p.encode() for p, r in zip(self.pieces, self.ranks, strict=True)]
        for byte, i in enumerate(self.byte_ids):
            if self.pieces[i] == f"<0x{byte:02X}>":
                out[i] = bytes([byte])
        return out


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def _ranked(vocabulary: Vocabulary) -> pa.Table:
    """(known, id, rank) of the pieces that merges make.

    Spark reads an Arrow table as it is. For a list of rows it would start further Python processes on each executor.
    """
    rows = [(p, i, int(r)) for i, (p, r) in enumerate(zip(vocabulary.pieces, vocabulary.ranks, strict=True)) if r is not None]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    kinds = {"known": pa.string(), "id": pa.int32(), "rank": pa.int32()}
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def lattice(words: DataFrame, vocabulary: Vocabulary, keys: list[str]) -> DataFrame:
    """The edges of each ``word``: its substrings that are pieces, and every single character.

    ``ends`` has the bits of an edge's two boundaries set. A character that is no piece has -1 minus its code point as
    its id.
    """
    pieces = words.sparkSession.createDataFrame(_ranked(vocabulary))
    # Joined by a number first: that is several times faster to look up than text.
    pieces = F.broadcast(pieces.withColumn("hash", F.xxhash64("known")))
    longest = max((len(p) for p, r in zip(vocabulary.pieces, vocabulary.ranks, strict=True) if r is not None), default=1)
    n = F.length("word")
    parts = (
        words.select("*", F.explode(F.sequence(F.lit(0), n - 1)).alias("start"))
        .select("*", F.explode(F.sequence(F.col("start") + 1, F.least(n, F.col("start") + longest))).alias("end"))
        .withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
    )
    single = F.col("end") == F.col("start") + 1
    edge = F.struct(
        F.coalesce("rank", F.lit(0)).alias("rank"),
        (_bit(F.col("start")) + _bit(F.col("end"))).alias("ends"),
        F.coalesce("id", -1 - F.ascii("piece")).alias("id"),
    )
    same = (F.xxhash64("piece") == F.col("hash")) & (F.col("piece") == F.col("known"))
    found = parts.join(pieces, same, "left").where(F.col("id").isNotNull() | single)
    return found.select(*keys, "word", edge.alias("edge"))


def _inner(ends: Column) -> Column:
    """The bits between the two that are set: with ends = 2**a + 2**b, that is 2**b - 2**(a + 1)."""
    return ends - 3 * ends.bitwiseAND(-ends)


def segment(edges: Column, length: Column) -> Column:
    """The ids of a word's pieces, from all its edges in order of rank and place."""

    def merge(bounds: Column, edge: Column) -> Column:
        inner = bounds.bitwiseAND(_inner(edge["ends"]))
        joins_two = (inner != 0) & (inner.bitwiseAND(inner - 1) == 0)
        fits = bounds.bitwiseAND(edge["ends"]) == edge["ends"]
        return F.when(fits & joins_two, bounds.bitwiseXOR(inner)).otherwise(bounds)

    def ids(bounds: Column) -> Column:
        def chosen(edge: Column) -> Column:
            fits = bounds.bitwiseAND(edge["ends"]) == edge["ends"]
            return fits & (bounds.bitwiseAND(_inner(edge["ends"])) == 0)

        placed = F.transform(F.filter(edges, chosen), lambda e: F.struct(e["ends"], e["id"]))
        return F.transform(F.array_sort(placed), lambda e: e["id"])

    return F.aggregate(edges, _bit(length + 1) - 1, merge, ids)


def _encoded(words: DataFrame, vocabulary: Vocabulary, *keys: str, carried: str = "word") -> DataFrame:
    """``words(*keys, word)`` with the ids of each word's pieces, and with the column ``carried`` as ``of``."""
    edges = lattice(words.withColumn("of", F.col(carried)), vocabulary, [*keys, "of"]).groupBy(*keys, "word")
    edges = edges.agg(F.first("of").alias("of"), F.sort_array(F.collect_list("edge")).alias("edges"))
    return edges.select("word", segment(F.col("edges"), F.length("word")).alias("ids"), "of")


def merge_pieces(word: str, known: dict[str, tuple[int, int]]) -> list[int]:
    """The ids of the pieces of a word of any length, given (rank, id) by piece; characters as in ``lattice``.

    Of all neighbours that make a piece together, those of the least rank are merged first, from the left.
    """
    n = len(word)
    end, before, waiting = list(range(1, n + 1)), list(range(-1, n)), []

    def offer(left: int) -> None:
        middle = end[left]
        if middle < n and (piece := known.get(word[left : end[middle]])):
            heappush(waiting, (piece[0], left, middle, end[middle]))

    for i in range(n - 1):
        offer(i)
    while waiting:
        _, left, middle, right = heappop(waiting)
        if end[left] == middle and end[middle] == right:
            end[left], end[middle], before[right] = right, -1, left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
    ids, at = [], 0
    while at < n:
        piece = word[at : end[at]]
        ids.append(known[piece][1] if piece in known else -1 - ord(piece))
        at = end[at]
    return ids


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of every character: 0 for blanks, 2 for letters, digits and marks, 1 for anything else."""
    kinds = np.array([1 + (category(chr(c))[0] in "LNM") for c in range(sys.maxunicode + 1)], np.int8)
    kinds[ord(BLANK)] = 0
    return kinds


def split_words(texts: Iterable[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and how many each text has.

    A word is a run of blanks, then of symbols, then of letters, each of which may be missing: no piece of the vocabulary
    runs on from a letter to anything else, nor on to a blank.
    """
    marked = [BLANK + text.replace(" ", BLANK) if text else "" for text in texts]
    joined = "".join(marked)
    characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    begins = np.ones(len(characters) + 1, bool)
    kinds = _kinds()[characters]
    begins[1:-1] = kinds[1:] < kinds[:-1]
    ends = np.cumsum(np.fromiter(map(len, marked), np.int64, len(marked)))
    begins[ends] = True
    widths = 1 + (characters >= 0x80).astype(np.int8) + (characters >= 0x800) + (characters >= 0x10000)
    first = np.flatnonzero(begins[:-1])
    places = np.append(0, np.cumsum(np.add.reduceat(widths, first, dtype=np.int64)) if len(first) else []).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(joined.encode())])
    return words, np.diff(np.searchsorted(first, ends), prepend=0)


def common_words(texts: DataFrame, vocabulary: Vocabulary, total: int) -> DataFrame:
    """The commonest words of a sample of ``texts(doc_id, text)``, encoded: at most ``COMMON_WORDS`` rows."""
    share = min(1.0, SAMPLE_CHARACTERS / max(1, total))
    sample = texts.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = split_words(batch["text"].to_pylist())[0].value_counts()
            yield pa.RecordBatch.from_arrays(counts.flatten(), names=["word", "n"])

    words = sample.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = words.where((F.col("n") > 1) & F.col("word").rlike(SHORT)).orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    # Dealt anew, as a sorted limit leaves all its rows in one partition. Without a number, Spark would put the new ones
    # together again, as words are small; but their edges are not.
    return stored(_encoded(words.select("word").repartition(COMMON_PARTITIONS, "word"), vocabulary).select("word", "ids"))


def _places(words: pa.Array, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``words`` are among the ``distinct`` ones, and where there.

    Only the distinct words are hashed, as a text has far fewer of them than there are common words.
    """
    at = pc.index_in(words, value_set=distinct)
    return np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False)), at.drop_null().to_numpy()


def rarer_words(texts: DataFrame, common: pa.Array) -> DataFrame:
    """(part, word) for the words of ``texts(part, text)`` that are not among the common ones, once for each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, sizes = split_words(batch["text"].to_pylist())
            coded = words.dictionary_encode()
            rare = np.ones(len(coded.dictionary), bool)
            rare[_places(common, coded.dictionary)[1]] = False
            codes = coded.indices.to_numpy()
            at = np.flatnonzero(rare[codes])
            owner = np.searchsorted(np.cumsum(sizes), at, "right")
            owner, code = np.divmod(np.unique(owner * len(rare) + codes[at]), max(1, len(rare)))
            found = [batch["part"].take(pa.array(owner)), coded.dictionary.take(pa.array(code))]
            yield pa.RecordBatch.from_arrays(found, ["part", "word"])

    return texts.select("part", "text").mapInArrow(find, "part bigint, word string")


def _compressed(texts: DataFrame) -> DataFrame:
    """``texts(part, doc_id, text)`` with each text compressed, which halves what is shuffled."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3).compress
        for batch in slices(batches):
            packed = pa.array([pack((t or "").encode()) for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["part"], batch["doc_id"], packed], ["part", "doc_id", "packed"])

    return texts.select("part", "doc_id", "text").mapInArrow(compress, "part bigint, doc_id bigint, packed binary")


def encode(docs: DataFrame, vocabulary: Vocabulary, group_characters: int = GROUP_CHARACTERS) -> DataFrame:
    """Token ids of every whole text of ``docs(doc_id, text)``: one row (doc_id, ids, exact) per row of ``docs``.

    ``exact`` tells whether the ids decode to the text. Characters outside the vocabulary become bytes. A null or
    empty text has no ids. As in SentencePiece itself, a blank is set before the text, and the character that marks
    blanks decodes as one. Each distinct word is encoded once. Documents are dealt into groups of about
    ``group_characters``, and each group gets the ids of its words, so that no task needs those of all.
    """
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = total // group_characters + 1
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part")
    texts = docs.select(part, F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    common = common_words(texts, vocabulary, total).select("word", "ids").toArrow()
    rarer = rarer_words(texts, common["word"].combine_chunks()).where(F.col("word").rlike(SHORT))
    # So many partitions that the edges of each are sorted in memory.
    rarer = rarer.withColumn("together", F.floor(F.col("part") / GROUPS_TOGETHER)).repartition(groups // 4 + 1, "word", "together")
    rarer = rarer.groupBy("word", "together").agg(F.collect_set("part").alias("parts"))
    encoded = _encoded(rarer, vocabulary, "together", carried="parts")
    encoded = encoded.select(F.explode("of").alias("dictionary"), "word", "ids")
    joined = _compressed(texts).groupBy("part").cogroup(encoded.groupBy("dictionary"))
    return joined.applyInArrow(_assembler(vocabulary, common), "doc_id bigint, ids array<int>, exact boolean")


def _assembler(vocabulary: Vocabulary, common: pa.Table):
    byte_ids, meaning = vocabulary.byte_ids, pa.array(vocabulary.as_bytes(), pa.binary())
    common = common.combine_chunks()
    known = {p: (int(r), i) for i, (p, r) in enumerate(zip(vocabulary.pieces, vocabulary.ranks, strict=True)) if r is not None}

    def spell(ids: list[int]) -> list[int]:
        """Ids with the bytes of characters that are no piece."""
        return [i for v in ids for i in ([v] if v >= 0 else [byte_ids[b] for b in chr(-1 - v).encode("utf-8", "replace")])]

    def assemble(texts: pa.Table, encoded: pa.Table) -> pa.Table:
        """Put the ids of each word in the places where the group's documents have it."""
        unpack = zstandard.ZstdDecompressor().decompress
        split = [split_words(unpack(t).decode() for t in some["packed"].to_pylist()) for some in slices(texts.to_batches(), 64)]
        n_words = np.concatenate([n for _, n in split] or [np.zeros(0, np.int64)])
        coded = pa.concat_arrays([w for w, _ in split] or [pa.array([], pa.string())]).dictionary_encode()
        distinct, at = coded.dictionary, coded.indices.to_numpy()
        row, lists = np.full(len(distinct), -1), []
        for table in (common, encoded):
            of, place = _places(table["word"].combine_chunks(), distinct)
            row[place] = sum(map(len, lists)) + np.arange(len(of))
            lists.append(table["ids"].combine_chunks().take(pa.array(of)).cast(pa.list_(pa.int32())))
        ids = pa.concat_arrays(lists).take(pa.array(row, mask=row < 0))
        # Words to merge step by step, and those with characters that are no piece.
        sizes = pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        odd = np.union1d(owner[ids.flatten().to_numpy(zero_copy_only=False) < 0], np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False)))
        listed = zip(distinct.take(pa.array(odd)).to_pylist(), ids.take(pa.array(odd)).to_pylist(), strict=True)
        spelt = pa.array([spell(merge_pieces(word, known) if found is None else found) for word, found in listed], ids.type)
        chosen = np.arange(len(sizes))
        chosen[odd] = len(sizes) + np.arange(len(odd))
        ids = pa.concat_arrays([ids, spelt]).take(pa.array(chosen))
        values, sizes = ids.flatten().to_numpy(zero_copy_only=False), ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        starts = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        back = pc.binary_join(pa.ListArray.from_arrays(starts, meaning.take(pa.array(values))), b"")
        right = pc.equal(back, distinct.cast(pa.binary())).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes[at])
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - ends + sizes[at], sizes[at]) + np.arange(ends[-1] if len(ends) else 0)
        last_word = np.append(0, np.cumsum(n_words))
        offsets = np.append(0, ends)[last_word].astype(np.int32)
        wrong = np.append(0, np.cumsum(~right[at]))[last_word]
        found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[places]))
        return pa.table({"doc_id": texts["doc_id"].combine_chunks(), "ids": found, "exact": pa.array(np.diff(wrong) == 0)})

    return assemble


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The text of every row of ``encoded(doc_id, ids)``. Null ids and ids outside the vocabulary stand for nothing."""
    meaning = dict(enumerate(vocabulary.as_bytes()))

    def rows(lists: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, ids in lists:
            text = b"".join(meaning.get(i, b"") for i in ids or ()).decode("utf-8", "replace")
            yield doc_id, text.replace(BLANK, " ").removeprefix(" ")

    return map_rows(encoded.select(F.col("doc_id").cast("bigint"), "ids"), rows, "doc_id bigint, text string")


def default_vocabulary() -> Vocabulary:
    """The 32,000-piece vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document."""
    return encode(documents(spark, root), default_vocabulary()).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "exact")
