"""Row filters: comparisons, ranges, membership, patterns, key lookups and positional slices.

Each is a ``where`` over native predicates, so Catalyst pushes what it can into
the Parquet scan. Label and position slices use :func:`add_row_id` instead of a
one-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.operators.ordering import add_row_id


def filter_compare(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where a comparison / null-test condition holds (AND, OR, NOT compose as Columns)."""
    return df.where(condition)


def filter_range(df: DataFrame, col: str, lo=None, hi=None, closed: str = "both") -> DataFrame:
    """Numbers or dates in a range: closed 'both', 'left', 'right' or 'neither'; a missing end is open."""
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if closed in ("both", "left") else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if closed in ("both", "right") else (c < hi))
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Sequence, negate: bool = False, ignore_case: bool = False) -> DataFrame:
    c = F.lower(F.col(col)) if ignore_case else F.col(col)
    vals = [v.lower() for v in values] if ignore_case else list(values)
    cond = c.isin(*vals)
    return df.where(~cond if negate else cond)


def filter_like(df: DataFrame, col: str, pattern: str, ignore_case: bool = False) -> DataFrame:
    """SQL LIKE (``%`` and ``_``); case-blind like SQLite's LIKE when asked."""
    c = F.col(col)
    return df.where(c.ilike(pattern) if ignore_case else c.like(pattern))


def filter_regex(df: DataFrame, col: str, pattern: str, anchored: bool = False, ignore_case: bool = False) -> DataFrame:
    """Regular-expression search anywhere, or a match at the start."""
    p = f"^(?:{pattern})" if anchored else pattern
    if ignore_case:
        p = "(?i)" + p
    return df.where(F.col(col).rlike(p))


def lookup_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[tuple], columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose (composite) key is one of ``values``, optionally only some columns."""
    cond = None
    for v in values:
        part = None
        for k, x in zip(keys, v):
            e = F.col(k) == F.lit(x)
            part = e if part is None else part & e
        cond = part if cond is None else cond | part
    out = df.where(cond if cond is not None else F.lit(False))
    return out.select(*columns) if columns else out


def slice_by_position(df: DataFrame, order_by: Sequence, start: int = 0, stop: int | None = None, step: int = 1,
                      at: Sequence[int] | None = None, invert: bool = False) -> DataFrame:
    """Zero-based, end-exclusive slices and strides in ``order_by`` order, or a list of positions; or their complement."""
    ranked = add_row_id(df, order_by, "_pos")
    p = F.col("_pos")
    if at is not None:
        cond = p.isin(*list(at))
    else:
        cond = (p >= start) & (((p - start) % step) == 0)
        if stop is not None:
            cond = cond & (p < stop)
    return ranked.where(~cond if invert else cond).drop("_pos")


def slice_by_label(df: DataFrame, key: str, first, last, order_by: Sequence) -> DataFrame:
    """Rows from the row labelled ``first`` to the row labelled ``last`` in row order, both included."""
    ranked = add_row_id(df, order_by, "_pos")
    ends = ranked.where(F.col(key).isin(first, last)).agg(
        F.min(F.when(F.col(key) == first, F.col("_pos"))).alias("_a"),
        F.max(F.when(F.col(key) == last, F.col("_pos"))).alias("_b"),
    )
    a, b = ends.select("_a").scalar(), ends.select("_b").scalar()
    return ranked.where((F.col("_pos") >= a) & (F.col("_pos") <= b)).drop("_pos")
