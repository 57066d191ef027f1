"""Panels: entities observed at ordered times, and skew-safe scans over them.

A :class:`Panel` names the entity key and a *total* order (a time column
followed by tie-breaks).  :func:`scan` evaluates running, look-ahead,
neighbour and whole-entity aggregates over each entity's ordered rows.

Why not a plain ``Window.partitionBy(entity)``?  A window puts every row of
one entity into one task.  Survey panels have hot entities (a test account
can hold a tenth of all visits or more), so ``scan`` splits entities that
exceed ``rows_per_block`` rows into consecutive time blocks:

1. one aggregation finds hot entities and their time range; at most
   ``N / rows_per_block`` rows come back to the driver and are broadcast,
   a proven bound.  Without hot entities the scan is a plain window;
2. each row gets a block number that is monotone in the panel order;
3. windows run per ``(entity, block)``;
4. per-block summaries of hot entities (again at most about
   ``2 N / rows_per_block`` rows) are combined across blocks with a small
   window and broadcast back, and each row merges its local result with the
   carry from earlier or later blocks.

Entities below the threshold form a single block and get the plain window
result.  Every aggregate supported here is associative across blocks, so the
answer does not depend on how rows are blocked or partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BLOCK_CONF = "panelkit.panel.rowsPerBlock"
DEFAULT_ROWS_PER_BLOCK = 2_000_000

_P = "__pk_"


def _names(value: str | Sequence[str]) -> tuple[str, ...]:
    return (value,) if isinstance(value, str) else tuple(value)


@dataclass(frozen=True)
class Panel:
    """Entity key plus a total ascending order (time first, then tie-breaks).

    All order columns sort ascending with NULLs first.  The first order
    column is used to cut hot entities into time blocks, so it should be a
    timestamp, date or number.
    """

    entity: tuple[str, ...]
    order: tuple[str, ...]
    rows_per_block: int | None = None
    hot_source: DataFrame | None = None

    def __init__(self, entity, order, rows_per_block=None, hot_source=None):
        object.__setattr__(self, "entity", _names(entity))
        object.__setattr__(self, "order", _names(order))
        object.__setattr__(self, "rows_per_block", rows_per_block)
        object.__setattr__(self, "hot_source", hot_source)

    def with_hot_source(self, df: DataFrame) -> Panel:
        """The same panel, finding hot entities in ``df`` (entity and first order columns)."""
        return Panel(self.entity, self.order, self.rows_per_block, df)

    def window(self):
        return Window.partitionBy(*self.entity).orderBy(*self.order)

    def with_rows_per_block(self, n: int) -> Panel:
        return Panel(self.entity, self.order, n, self.hot_source)


@dataclass(frozen=True)
class Agg:
    """One aggregate for :func:`scan`; build it with the helpers below."""

    kind: str
    expr: Column | None
    name: str


def last_value(expr, name):
    """Last non-NULL value at or before the row."""
    return Agg("last", _col(expr), name)


def next_value(expr, name):
    """First non-NULL value strictly after the row."""
    return Agg("next", _col(expr), name)


def running_sum(expr, name):
    """Sum from the entity's first row to this row (NULL if all NULL)."""
    return Agg("sum", _col(expr), name)


def running_max(expr, name):
    return Agg("max", _col(expr), name)


def running_min(expr, name):
    return Agg("min", _col(expr), name)


def future_min(expr, name):
    """Minimum from this row to the entity's last row."""
    return Agg("fmin", _col(expr), name)


def future_max(expr, name):
    return Agg("fmax", _col(expr), name)


def row_number(name):
    """Position of the row within its entity, from 1."""
    return Agg("rn", None, name)


def previous_row(expr, name):
    """Value of the expression on the previous row (NULL on the first row)."""
    return Agg("prev", _col(expr), name)


def following_row(expr, name):
    """Value of the expression on the next row (NULL on the last row)."""
    return Agg("follow", _col(expr), name)


def entity_min(expr, name):
    return Agg("emin", _col(expr), name)


def entity_max(expr, name):
    return Agg("emax", _col(expr), name)


def entity_sum(expr, name):
    return Agg("esum", _col(expr), name)


def entity_count(name):
    return Agg("ecount", None, name)


def entity_last(expr, name):
    """The entity's last non-NULL value, on every row."""
    return Agg("elast", _col(expr), name)


def _col(expr) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def _order_key(df: DataFrame, name: str) -> Column:
    """A LongType key that is monotone in the column's ascending order."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        epoch = F.lit("1970-01-01 00:00:00").cast(dtype.simpleString())
        return F.timestamp_diff("MICROSECOND", epoch, c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, (T.IntegralType,)):
        return c.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.floor(c).cast("long")
    return F.lit(None).cast("long")


def _reverse_frames(partition: Sequence[str], order: Sequence[str]):
    """Frames over the rows after (excluding, including) the current one.

    A frame ending at UNBOUNDED FOLLOWING is re-evaluated for every row, which
    is quadratic in the partition size.  The same rows form a growing frame
    under the reversed order, which Spark evaluates incrementally, so look-ahead
    aggregates are written over the reversed order: ``last`` there is the
    next value here.
    """
    rev = Window.partitionBy(*partition).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rev.rowsBetween(Window.unboundedPreceding, -1), rev.rowsBetween(Window.unboundedPreceding, Window.currentRow)


_HOT_CACHE: dict = {}
_HOT_CACHE_SIZE = 64


def _hot_rows(hot_stats: DataFrame, cache_key):
    """Collect the (bounded) hot-entity statistics, memoised per explicit source plan.

    Statistics from a named source (such as the raw visits table) are shared
    by every scan over it in a session.  A stale memo cannot change results:
    block numbers stay monotone in time, so only the balance of the split
    could suffer.
    """
    if cache_key is None:
        return hot_stats.collect()
    if cache_key not in _HOT_CACHE:
        if len(_HOT_CACHE) >= _HOT_CACHE_SIZE:
            _HOT_CACHE.pop(next(iter(_HOT_CACHE)))
        _HOT_CACHE[cache_key] = hot_stats.collect()
    return _HOT_CACHE[cache_key]


def _rows_per_block(df: DataFrame, panel: Panel, rows_per_block: int | None) -> int:
    if rows_per_block:
        return int(rows_per_block)
    if panel.rows_per_block:
        return int(panel.rows_per_block)
    conf = df.sparkSession.conf.get(ROWS_PER_BLOCK_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_BLOCK


def scan(
    df: DataFrame,
    panel: Panel,
    aggs: Sequence[Agg],
    *,
    rows_per_block: int | None = None,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Add one column per ``Agg``, evaluated over each entity's ordered rows.

    ``hot_source`` may name a cheaper frame with the entity and first order
    columns (for example the raw table before de-duplication) from which hot
    entities are found; any superset of the rows gives the same answer.
    """
    limit = _rows_per_block(df, panel, rows_per_block)
    ent = list(panel.entity)
    order = list(panel.order)
    blk, lo, nb, width, hot = (f"{_P}blk", f"{_P}lo", f"{_P}nb", f"{_P}w", f"{_P}hot")
    key = _order_key(df, order[0])

    blocks = F.ceil(F.col(f"{_P}n") / F.lit(limit)).cast("long")
    if hot_source is None:
        hot_source = panel.hot_source
    source = hot_source if hot_source is not None else df
    hot_stats = (
        source.select(*ent, _order_key(source, order[0]).alias(f"{_P}k"))
        .groupBy(*ent)
        .agg(
            F.count(F.lit(1)).alias(f"{_P}n"),
            F.min(f"{_P}k").alias(lo),
            F.max(f"{_P}k").alias(f"{_P}hi"),
        )
        .where(F.col(f"{_P}n") > limit)
        .select(
            *ent,
            F.coalesce(F.col(lo), F.lit(0)).cast("long").alias(lo),
            blocks.alias(nb),
            F.greatest(F.ceil((F.col(f"{_P}hi") - F.col(lo) + 1) / blocks), F.lit(1)).cast("long").alias(width),
        )
    )
    hot_rows = _hot_rows(hot_stats, cache_key=(source.semanticHash(), tuple(ent), order[0], limit)
                         if hot_source is not None else None)
    if not hot_rows:
        return _plain_scan(df, panel, aggs)
    stats = df.sparkSession.createDataFrame(hot_rows, hot_stats.schema)
    base = df.join(F.broadcast(stats), on=ent, how="left")
    base = base.withColumn(hot, F.col(nb).isNotNull()).withColumn(
        blk,
        F.when(
            F.col(hot),
            F.when(key.isNull(), F.lit(0)).otherwise(
                F.least(F.floor((key - F.col(lo)) / F.col(width)), F.col(nb) - 1)
            ),
        )
        .otherwise(F.lit(0))
        .cast("long"),
    )

    wb = Window.partitionBy(*ent, blk).orderBy(*order)
    past = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after, ahead = _reverse_frames([*ent, blk], order)
    whole = wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    rn, cnt = f"{_P}rn", f"{_P}cnt"
    local = {rn: F.row_number().over(wb), cnt: F.count(F.lit(1)).over(whole)}
    summary = [F.count(F.lit(1)).alias(cnt)]
    ordstruct = F.struct(*[F.col(c) for c in order])
    for i, a in enumerate(aggs):
        lc, sc = f"{_P}l{i}", f"{_P}s{i}"
        x = a.expr
        if a.kind == "last":
            local[lc] = F.last(x, ignorenulls=True).over(past)
            summary.append(F.max_by(x, F.when(x.isNotNull(), ordstruct)).alias(sc))
        elif a.kind == "elast":
            local[lc] = F.last(x, ignorenulls=True).over(whole)
            summary.append(F.max_by(x, F.when(x.isNotNull(), ordstruct)).alias(sc))
        elif a.kind == "next":
            local[lc] = F.last(x, ignorenulls=True).over(after)
            summary.append(F.min_by(x, F.when(x.isNotNull(), ordstruct)).alias(sc))
        elif a.kind == "sum":
            local[lc] = F.sum(x).over(past)
            summary.append(F.sum(x).alias(sc))
        elif a.kind in ("max", "emax"):
            local[lc] = F.max(x).over(past if a.kind == "max" else whole)
            summary.append(F.max(x).alias(sc))
        elif a.kind in ("min", "emin"):
            local[lc] = F.min(x).over(past if a.kind == "min" else whole)
            summary.append(F.min(x).alias(sc))
        elif a.kind == "fmin":
            local[lc] = F.min(x).over(ahead)
            summary.append(F.min(x).alias(sc))
        elif a.kind == "fmax":
            local[lc] = F.max(x).over(ahead)
            summary.append(F.max(x).alias(sc))
        elif a.kind == "esum":
            local[lc] = F.sum(x).over(whole)
            summary.append(F.sum(x).alias(sc))
        elif a.kind == "prev":
            local[lc] = F.lag(x, 1).over(wb)
            summary.append(F.max_by(x, ordstruct).alias(sc))
        elif a.kind == "follow":
            local[lc] = F.lead(x, 1).over(wb)
            summary.append(F.min_by(x, ordstruct).alias(sc))
        elif a.kind in ("rn", "ecount"):
            pass
        else:
            raise ValueError(f"unknown aggregate kind {a.kind!r}")

    ws = Window.partitionBy(*ent).orderBy(blk)
    before_b = ws.rowsBetween(Window.unboundedPreceding, -1)
    after_b = ws.rowsBetween(1, Window.unboundedFollowing)
    all_b = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry_cols = [F.sum(cnt).over(before_b).alias(f"{_P}coff"), F.sum(cnt).over(all_b).alias(f"{_P}ccnt")]
    for i, a in enumerate(aggs):
        sc, cc = f"{_P}s{i}", f"{_P}c{i}"
        k = a.kind
        if k == "last":
            carry_cols.append(F.last(sc, ignorenulls=True).over(before_b).alias(cc))
        elif k == "next":
            carry_cols.append(F.first(sc, ignorenulls=True).over(after_b).alias(cc))
        elif k == "elast":
            carry_cols.append(F.last(sc, ignorenulls=True).over(all_b).alias(cc))
        elif k == "sum":
            carry_cols.append(F.sum(sc).over(before_b).alias(cc))
        elif k == "max":
            carry_cols.append(F.max(sc).over(before_b).alias(cc))
        elif k == "min":
            carry_cols.append(F.min(sc).over(before_b).alias(cc))
        elif k == "fmin":
            carry_cols.append(F.min(sc).over(after_b).alias(cc))
        elif k == "fmax":
            carry_cols.append(F.max(sc).over(after_b).alias(cc))
        elif k == "emin":
            carry_cols.append(F.min(sc).over(all_b).alias(cc))
        elif k == "emax":
            carry_cols.append(F.max(sc).over(all_b).alias(cc))
        elif k == "esum":
            carry_cols.append(F.sum(sc).over(all_b).alias(cc))
        elif k == "prev":
            carry_cols.append(F.lag(sc, 1).over(ws).alias(cc))
        elif k == "follow":
            carry_cols.append(F.lead(sc, 1).over(ws).alias(cc))

    carry = (
        base.where(F.col(hot))
        .groupBy(*ent, blk)
        .agg(*summary)
        .select(*ent, blk, *carry_cols)
    )
    out = base.withColumns(local).join(F.broadcast(carry), on=[*ent, blk], how="left")

    results = {}
    coff = F.coalesce(F.col(f"{_P}coff"), F.lit(0))
    is_hot = F.col(hot)
    for i, a in enumerate(aggs):
        lcol, ccol = F.col(f"{_P}l{i}"), F.col(f"{_P}c{i}")
        k = a.kind
        if k in ("last", "next"):
            r = F.coalesce(lcol, ccol)
        elif k == "sum":
            r = F.when(lcol.isNull() & ccol.isNull(), F.lit(None)).otherwise(
                F.coalesce(lcol, F.lit(0)) + F.coalesce(ccol, F.lit(0))
            )
        elif k in ("max", "fmax"):
            r = F.greatest(lcol, ccol)
        elif k in ("min", "fmin"):
            r = F.least(lcol, ccol)
        elif k in ("emin", "emax", "esum", "elast"):
            r = F.when(is_hot, ccol).otherwise(lcol)
        elif k == "ecount":
            r = F.when(is_hot, F.col(f"{_P}ccnt")).otherwise(F.col(cnt))
        elif k == "rn":
            r = (F.col(rn) + coff).cast("int")
        elif k == "prev":
            r = F.when(F.col(rn) == 1, ccol).otherwise(lcol)
        elif k == "follow":
            r = F.when(F.col(rn) == F.col(cnt), ccol).otherwise(lcol)
        results[a.name] = r
    out = out.withColumns(results)
    return out.drop(*[c for c in out.columns if c.startswith(_P)])


def _plain_scan(df: DataFrame, panel: Panel, aggs: Sequence[Agg]) -> DataFrame:
    """The single-block case: one window per entity, no carries."""
    w = Window.partitionBy(*panel.entity).orderBy(*panel.order)
    past = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after, ahead = _reverse_frames(list(panel.entity), list(panel.order))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {}
    for a in aggs:
        x, k = a.expr, a.kind
        if k == "last":
            c = F.last(x, ignorenulls=True).over(past)
        elif k == "next":
            c = F.last(x, ignorenulls=True).over(after)
        elif k == "elast":
            c = F.last(x, ignorenulls=True).over(whole)
        elif k == "sum":
            c = F.sum(x).over(past)
        elif k == "max":
            c = F.max(x).over(past)
        elif k == "min":
            c = F.min(x).over(past)
        elif k == "fmin":
            c = F.min(x).over(ahead)
        elif k == "fmax":
            c = F.max(x).over(ahead)
        elif k == "emin":
            c = F.min(x).over(whole)
        elif k == "emax":
            c = F.max(x).over(whole)
        elif k == "esum":
            c = F.sum(x).over(whole)
        elif k == "ecount":
            c = F.count(F.lit(1)).over(whole)
        elif k == "rn":
            c = F.row_number().over(w).cast("int")
        elif k == "prev":
            c = F.lag(x, 1).over(w)
        elif k == "follow":
            c = F.lead(x, 1).over(w)
        else:
            raise ValueError(f"unknown aggregate kind {k!r}")
        cols[a.name] = c
    return df.withColumns(cols)
