"""Mining hard negatives: rows of another label that are nearly as similar to an anchor as one of its positives.

Vectors are compared in tiles of a part of the rows with a part of the anchors. A tile gives away only what can still reach
the result, so what is shuffled stays small beside the number of comparisons. The shuffle deals rows out by anchor and
sorts them by (anchor, descending score, id). One pass over the sorted rows then opens a window at each positive and
hands the negatives that follow to the open windows, so no more than the open windows of one anchor are in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.corpus import map_rows, stored

#: Rows and anchors that are compared with each other in one task.
TILE_ROWS, TILE_ANCHORS = 4096, 1024
POSITIVES, NEGATIVES = 5, 5
#: Least score of a hard negative, in hundredths of the positive's.
LEAST_PERCENT = 80
#: What components are multiplied with before they are rounded down.
SCALE = 256

_SCORED = "anchor_id bigint, vec_id bigint, score bigint"
_MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """One row (vec_id, label, vector) for each id, of rows with a label and finite components, which become integers."""
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & ~bad)
    one = F.min(F.struct("label", whole.alias("vector"))).alias("one")
    return rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(one).select("vec_id", "one.*")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, with zeros after the end of shorter ones."""
    out = np.zeros((len(vectors), width), np.int64)
    sizes = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(rows: pa.Table, anchors: pa.Table) -> np.ndarray:
    """Exact inner products, one row for each anchor."""
    width = max(max((len(v) for v in t["vector"]), default=0) for t in (rows, anchors))
    a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2**53:  # sums of doubles are exact up to there, and several times faster
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _first(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """(row, column) of the first ``n`` allowed scores of each row; higher ones come first, of equal ones the least id."""
    lowest = np.iinfo(np.int64).min
    left = np.where(allowed, scores, lowest)
    if left.shape[1] > n:
        least = np.partition(left, -n, axis=1)[:, -n]
        allowed = allowed & (left >= least[:, None])
    at, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[at, column], at))
    at, column = at[order], column[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    return np.stack([at, column])[:, place < n]


def _found(anchors: pa.Table, rows: pa.Table, scores: np.ndarray, places: np.ndarray) -> pa.Table:
    anchor_ids, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    return pa.table({"anchor_id": anchor_ids[places[0]], "vec_id": ids[places[1]], "score": scores[places[0], places[1]]})


def _compare(rows: DataFrame, anchors: DataFrame, tile: tuple[int, int], function) -> DataFrame:
    """Apply ``function`` to every tile of rows and anchors."""
    row_parts, anchor_parts = (df.count() // size + 1 for df, size in zip((rows, anchors), tile, strict=True))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        df = df.select(*(F.col(c).alias(c) for c in df.columns))  # both sides may come from one table
        df = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    left = dealt(rows, "row_part", row_parts, "anchor_part", anchor_parts).groupBy("row_part", "anchor_part")
    right = dealt(anchors, "anchor_part", anchor_parts, "row_part", row_parts).groupBy("row_part", "anchor_part")
    return left.cogroup(right).applyInArrow(function, _SCORED)


def nearest_positives(rows: DataFrame, anchors: DataFrame, n: int, tile: tuple[int, int]) -> DataFrame:
    """The first ``n`` other rows of each anchor's label: (anchor_id, vec_id, score)."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        scores, ids = _scores(rows, anchors), rows["vec_id"].to_numpy()
        same = anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()
        other = anchors["vec_id"].to_numpy()[:, None] != ids
        return _found(anchors, rows, scores, _first(scores, same & other, ids, n))

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = _compare(rows, anchors, tile, search).withColumn("place", F.row_number().over(order))
    return found.where(F.col("place") <= n).drop("place")


def candidates(rows: DataFrame, anchors: DataFrame, n: int, percent: int, tile: tuple[int, int]) -> DataFrame:
    """Rows of other labels that may be among the first ``n`` in the window of a positive: (anchor_id, vec_id, score).

    ``anchors`` has the scores of each anchor's positives. Of each tile, the first ``n`` of every window are enough.
    """

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        scores, ids = _scores(rows, anchors), rows["vec_id"].to_numpy()
        other = anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy()
        windows, places = anchors["positives"].to_pylist(), []
        for k in range(max(map(len, windows), default=0)):
            at = np.array([i for i, w in enumerate(windows) if len(w) > k])
            most = np.array([windows[i][k] for i in at])
            least = np.array([-(-percent * windows[i][k] // 100) for i in at])
            own = scores[at]
            inside = other[at] & (own <= most[:, None]) & (own >= least[:, None])
            row, column = _first(own, inside, ids, n)
            places.append(np.stack([at[row], column]))
        if not places:
            return _found(anchors, rows, scores, np.zeros((2, 0), np.int64))
        return _found(anchors, rows, scores, np.unique(np.concatenate(places, axis=1), axis=1))

    return _compare(rows, anchors, tile, search)


def _windows(n: int, percent: int):
    def emit(rows: Iterable[tuple]) -> Iterator[tuple]:
        """Rows come by anchor, from the highest score on, positives before negatives of the same score."""
        anchor, opened = None, []
        for anchor_id, below, negative, vec_id in rows:
            if anchor_id != anchor:
                anchor, opened = anchor_id, []
            if not negative:
                opened.append([vec_id, -below, 0])
                continue
            opened = [w for w in opened if w[2] < n and -100 * below >= percent * w[1]]
            for window in opened:
                window[2] += 1
                yield anchor_id, window[0], window[2], vec_id, window[1], -below

    return emit


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
    tile: tuple[int, int] = (TILE_ROWS, TILE_ANCHORS),
) -> DataFrame:
    """Hard negatives of the rows of ``vectors(vec_id, embedding, label)`` that ``is_anchor`` (over vec_id, label) chooses.

    A row's score is its inner product with the anchor, over components multiplied by ``scale`` and rounded down, so that
    scores are exact and ties do not depend on the order of sums. For each anchor and each of its first ``positives``
    other rows of the same label, the result has the first ``negatives`` rows of other labels whose score is at most the
    positive's and at least ``least_percent`` hundredths of it. Higher scores come first, of equal ones the least id.

    Rows with a null id, label, vector or component, or a component that is not finite, take no part. Of several rows
    with one id the one with the least label and vector counts. Shorter vectors end in zeros. Other columns are ignored.
    """
    rows = stored(usable(vectors, scale))
    anchors = rows.where(is_anchor)
    found = stored(nearest_positives(rows, anchors, positives, tile))
    scores = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("positives"))
    near = candidates(rows, anchors.join(scores, "vec_id"), negatives, least_percent, tile)
    key = [F.col("anchor_id"), (-F.col("score")).alias("below")]
    both = found.select(*key, F.lit(0).alias("negative"), "vec_id").union(near.select(*key, F.lit(1), "vec_id"))
    ordered = both.repartition("anchor_id").sortWithinPartitions("anchor_id", "below", "negative", "vec_id")
    return map_rows(ordered, _windows(negatives, least_percent), _MINED)
