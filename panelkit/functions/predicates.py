"""Row-wise tests across several columns, folded into one expression."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(columns: Iterable) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in columns]


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def _all(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, tests) if tests else F.lit(True)


def any_not_null(columns) -> Column:
    return _any([c.isNotNull() for c in _cols(columns)])


def all_not_null(columns) -> Column:
    return _all([c.isNotNull() for c in _cols(columns)])


def any_null(columns) -> Column:
    return _any([c.isNull() for c in _cols(columns)])


def all_null(columns) -> Column:
    return _all([c.isNull() for c in _cols(columns)])


def any_equal(columns, value) -> Column:
    """True when any column equals the value; NULL cells count as not equal."""
    return _any([F.coalesce(c == F.lit(value), F.lit(False)) for c in _cols(columns)])


def all_equal(columns, value) -> Column:
    return _all([F.coalesce(c == F.lit(value), F.lit(False)) for c in _cols(columns)])


def all_equal_or_null(columns, value) -> Column:
    return _all([c.isNull() | (c == F.lit(value)) for c in _cols(columns)])


def all_in(columns, values) -> Column:
    return _all([F.coalesce(c.isin(list(values)), F.lit(False)) for c in _cols(columns)])


def array_holds_any(array_column, values) -> Column:
    arr = F.col(array_column) if isinstance(array_column, str) else array_column
    return F.arrays_overlap(arr, F.array(*[F.lit(v) for v in values]))


def count_equal(columns, value) -> Column:
    """Number of columns equal to the value (NULL-safe for a NULL value)."""
    if value is None:
        tests = [c.isNull() for c in _cols(columns)]
    else:
        tests = [F.coalesce(c == F.lit(value), F.lit(False)) for c in _cols(columns)]
    return reduce(lambda a, b: a + b, [t.cast("int") for t in tests])


def sum_treating_null_as_zero(columns) -> Column:
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in _cols(columns)])


def any_yes(columns, yes: str = "Yes") -> Column:
    """'Yes' if any column is yes; else 'No' if any is answered; else NULL.

    A Yes is never undone by a later NULL.
    """
    cols = _cols(columns)
    return (
        F.when(any_equal(cols, yes), F.lit(yes))
        .when(any_not_null(cols), F.lit("No"))
        .otherwise(F.lit(None).cast("string"))
    )
