"""Packing documents of different lengths into training sequences of one length, with as little padding as possible.

Only lengths matter for where a piece goes, and there are no more lengths than a sequence has tokens. So the plan is made
from how many pieces there are of each length: it says which sequences take the first so many pieces of a length, which the
next, and so on. Spark numbers the pieces of each length and looks up their places.

Of pieces longer than a third of a sequence, two fit into one at most. They are paired first, the longest with the longest
that still fits beside it. The shorter ones then go, longest first, where the least room is left that takes them.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from panelkit.llm.corpus import documents, stored

CAPACITY = 2048
#: The id set after each document.
END = 0
#: Pieces that are numbered together in one task.
NUMBERED_TOGETHER = 1_000_000
#: How the vocabulary's texts are cut into words before pairs of bytes are merged.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of blanks too long for the search of ``WORDS``. All but its last blank are one word, or all at the end of a text.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """The function from a text to its ids, given the content of a byte-pair vocabulary file."""
    import tiktoken

    known = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=known, special_tokens={})
    word = tiktoken.Encoding("word", pat_str="(?s).+", mergeable_ranks=known, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return words.encode_to_numpy(text)
        except ValueError:
            parts, at = [], 0
            for run in LONG_BLANK.finditer(text):
                end = run.end() - (run.end() < len(text))
                parts += words.encode_to_numpy(text[at : run.start()]), word.encode_to_numpy(text[run.start() : end])
                at = end
            return np.concatenate([*parts, words.encode_to_numpy(text[at:])])

    return encode


def cut(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every whole text of ``docs(doc_id, text)``, closed by ``END``, in pieces of at most ``capacity``.

    ``ranks`` is the content of a byte-pair vocabulary file. Only the first piece of a text may be shorter than
    ``capacity``. ``ids`` holds 32-bit little-endian numbers and ``start`` counts the ids of the text before the piece. A
    null or empty text is one piece with ``END`` alone. Repeated rows give repeated pieces; other columns are ignored.
    """
    names = [part.split()[0] for part in PIECE.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), END).astype("<u4")
                ends = range(len(ids) - (len(ids) - 1) // capacity * capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = ends[piece - 1] if piece else 0
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                held += len(ids)
                if held > 4_000_000:
                    yield _batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pieces, PIECE)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, side_by_side, sequence, offset), given their ``counts``.

    From number ``first`` on, ``side_by_side`` pieces of a length go into ``sequence`` from ``offset`` on, as many into the
    next sequence, and so on up to the next entry of that length.
    """
    places, done, opened = [], Counter(), 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs of sequences (first, n) by what they still take
    rooms: list[int] = []

    def place(length: int, n: int, side_by_side: int, sequence: int, free: int) -> None:
        places.append((length, done[length], side_by_side, sequence, capacity - free))
        done[length] += n

    def leave(free: int, sequence: int, n: int) -> None:
        if free and n:
            if not room[free]:
                insort(rooms, free)
            room[free].append((sequence, n))

    left = {length: n for length, n in counts.items() if 3 * length > capacity}
    lengths = sorted(left)
    while lengths:
        longest = lengths[-1]
        beside = bisect_right(lengths, capacity - longest) - 1
        if beside == len(lengths) - 1 and left[longest] == 1:
            beside -= 1
        partner = lengths[beside] if beside >= 0 else 0
        if partner == longest:
            n = left[longest] // 2
        else:
            n = min(left[longest], left[partner]) if partner else left[longest]
        place(longest, n, 1, opened, capacity)
        left[longest] -= n
        if partner:
            place(partner, n, 1, opened, capacity - longest)
            left[partner] -= n
        leave(capacity - longest - partner, opened, n)
        opened += n
        lengths = [x for x in lengths if left[x]]

    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-n // (capacity // length))
                leave(capacity, opened, new)
                opened += new
                continue
            free = rooms[at]
            sequence, runs = room[free].pop()
            if not room[free]:
                rooms.pop(at)
            fit = free // length
            full, rest = min(runs, n // fit), 0
            if full:
                place(length, full * fit, fit, sequence, free)
                leave(free - fit * length, sequence, full)
            n -= full * fit
            if full < runs and n:
                rest, n = n, 0
                place(length, rest, rest, sequence + full, free)
                leave(free - rest * length, sequence + full, 1)
            leave(free, sequence + full + bool(rest), runs - full - bool(rest))
    return places


def _numbered(items: DataFrame, keys: list[str], together: int) -> tuple[DataFrame, dict[int, int]]:
    """``items`` with a ``number`` from 0 among those of the same length, and how many there are of each length."""
    counts = {r.length: r.n for r in items.groupBy("length").agg(F.count("*").alias("n")).collect()}
    parts = sum(counts.values()) // together + 1
    items = items.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy(*keys)) - 1
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    sizes = items.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", before.alias("before"))
    numbered = items.withColumn("own", own).join(sizes, ["length", "part"])
    return numbered.withColumn("number", F.col("own") + F.col("before")).drop("own", "before", "part"), counts


def pack(items: DataFrame, keys: list[str], capacity: int = CAPACITY, together: int = NUMBERED_TOGETHER) -> DataFrame:
    """Give each row of ``items`` a ``sequence_id`` and an ``offset`` in it, so that few sequences of ``capacity`` are used.

    ``items`` has a ``length`` from 1 to ``capacity``; another one raises an error. ``keys`` are columns that tell rows
    apart; rows equal in all of them are packed like any others. Sequences are filled without gaps from offset 0. The
    rows are read several times, so ``items`` should be a stored table.
    """
    items = items.withColumn("length", F.col("length").cast("bigint"))
    numbered, counts = _numbered(items, keys, together)
    if wrong := [x for x in counts if x is None or not 1 <= x <= capacity]:
        raise ValueError(f"lengths must be from 1 to {capacity}, not {wrong[0]}")
    places = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    span = max(counts.values(), default=0) + 1  # more than any number, so that length and number make one sorted key
    begins = places[:, 0] * span + places[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "number"))
            _, first, side_by_side, sequence, offset = places[np.searchsorted(begins, length * span + number, "right") - 1].T
            row, column = np.divmod(number - first, side_by_side)
            rest = batch.drop_columns("number")
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(sequence + row), pa.array(offset + column * length)],
                [*rest.schema.names, "sequence_id", "offset"],
            )

    schema = numbered.drop("number").schema.add("sequence_id", LongType()).add("offset", LongType())
    return numbered.mapInArrow(look_up, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids), from the ``ids`` of their pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def default_ranks() -> bytes:
    """The 50,000-piece vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    pieces = cut(documents(spark, root), default_ranks())
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(pieces, ["doc_id", "piece", "ids_crc32"])
