import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def texts():
    prose = "The visit's form, as they've said, wasn't (quite) filled in:  42 rows\n\n\tétaient vides. "
    odd = ["", None, "\x00\x1c\x85  x", "naïve 东京 🙂🙂 é", "a" * 5000, " " * 3000 + "x", "x" + "\n" * 2500]
    return [prose * 60, prose[:50], *odd, prose * 400, prose[:50], " ".join(map(str, range(900)))]


def test_ids_equal_those_of_another_tokenizer_library(tokenizer):
    encode = packing.encoder(packing.default_ranks())
    for text in texts():
        assert encode(text or "").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_very_long_runs_of_blanks(tokenizer):
    encode = packing.encoder(packing.default_ranks())
    for text in ("a " + " " * 400_000 + "b\n", "a" + "\n" * 400_000 + " b", "é" + " " * 400_000):
        ids = encode(text).tolist()
        assert tokenizer.decode(ids) == text
        # Runs of even length under the limit are cut alike, but for the number of equal ids in the middle.
        short = tokenizer.encode(text[:2] + text[2:4] * 1000 + text[-3:], add_special_tokens=False).ids
        assert ids[:3] == short[:3] and ids[-2:] == short[-2:]


def test_pieces_fill_sequences_without_gaps_and_give_the_texts_back(docs_of, tokenizer):
    docs = docs_of(texts()).withColumnRenamed("lang", "length").withColumnRenamed("source", "piece")
    pieces = packing.cut(docs, packing.default_ranks(), 256)
    packed = packing.pack(pieces, ["doc_id", "piece"], 256, together=7)
    rows, whole = packed.collect(), {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    found, ends = {}, Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = whole[r.sequence_id][r.offset : r.offset + r.length]
        assert len(ids) == r.length and len(found.setdefault(r.doc_id, [])) == r.start
        assert r.piece == 0 or r.length == 256
        found[r.doc_id] += ids.tolist()
        ends[r.sequence_id] += r.length
    assert all(len(whole[s]) == n <= 256 for s, n in ends.items())
    for i, text in enumerate(texts()):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END], i


def fewest(counts, capacity):
    """Sequences that any packing needs: half as many as pieces over a third, or those over a half and what has no room there."""
    items = np.repeat(list(counts), list(counts.values()))
    best = max(-(-int(items.sum()) // capacity), -(-int((3 * items > capacity).sum()) // 2))
    for least in range(1, capacity // 2 + 1):
        long, rest = items[2 * items > capacity], items[(2 * items <= capacity) & (items >= least)]
        room = (capacity - long[long <= capacity - least]).sum()
        best = max(best, len(long) + max(0, -(-int(rest.sum() - room) // capacity)))
    return best


def sequences_of(counts, capacity):
    """The pieces (offset, length) of each sequence, after the plan."""
    out, places = {}, sorted(packing.plan(counts, capacity))
    for (length, first, together, sequence, offset), then in zip(places, [*places[1:], (0,)], strict=True):
        for k in range((then[1] if then[0] == length else counts[length]) - first):
            row, column = divmod(k, together)
            out.setdefault(sequence + row, []).append((offset + column * length, length))
    return out


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40), min_size=1, max_size=25))
def test_plan_places_every_piece_once_without_gaps(counts):
    found = sequences_of(counts, 60)
    assert Counter(length for pieces in found.values() for _, length in pieces) == counts
    for pieces in found.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 60
    assert len(found) <= 1.25 * fewest(counts, 60) + 1


def test_usual_lengths_need_hardly_more_sequences_than_any_packing():
    draw = np.random.default_rng(7)
    lengths = np.minimum(2048, draw.lognormal(6.5, 1.1, 50_000).astype(int) + 1)
    counts = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True), strict=True)}
    assert len(sequences_of(counts, 2048)) <= 1.001 * fewest(counts, 2048) + 1


def test_empty_tables_repeated_rows_and_wrong_lengths(docs_of, spark):
    ranks = packing.default_ranks()
    assert packing.pack(packing.cut(docs_of([]), ranks), ["doc_id"]).count() == 0
    docs = docs_of(["twice"])
    rows = packing.pack(packing.cut(docs.union(docs), ranks), ["doc_id", "piece"]).collect()
    assert sorted((r.offset, r.sequence_id) for r in rows) == [(0, 0), (rows[0].length, 0)]
    for wrong in (0, 3000, None):
        with pytest.raises(ValueError, match="lengths must be"):
            packing.pack(spark.createDataFrame([(1, wrong)], "id int, length int"), ["id"])
