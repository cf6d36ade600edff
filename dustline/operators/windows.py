"""Window operators over keyed groups: numbering, ranks, running totals, lags, changes, rolling statistics.

Each takes explicit partition keys and an ``order_by``; a window with no keys
would put a whole table in one task, so callers without keys should aggregate
first (these run on bounded tables) or use :func:`dustline.operators.ordering.add_row_id`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustline.functions.timeutil import ntz_micros

ColumnLike = Column | str


def _w(keys: Sequence[str], order_by: Sequence[ColumnLike] | None = None):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*order_by) if order_by else w


def number_within_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], name: str = "n") -> DataFrame:
    """Running 1-based number per group in ``order_by`` order."""
    return df.withColumn(name, F.row_number().over(_w(keys, order_by)))


def rank_rows(df: DataFrame, value: str, keys: Sequence[str] = (), descending: bool = True, name: str = "rank") -> DataFrame:
    """Rank with gaps (SQL RANK)."""
    o = F.col(value).desc() if descending else F.col(value).asc()
    return df.withColumn(name, F.rank().over(_w(keys, [o])))


def dense_rank_rows(df: DataFrame, value: str, keys: Sequence[str] = (), descending: bool = True,
                    name: str = "dense_rank") -> DataFrame:
    """Rank without gaps (SQL DENSE_RANK)."""
    o = F.col(value).desc() if descending else F.col(value).asc()
    return df.withColumn(name, F.dense_rank().over(_w(keys, [o])))


def running_total(df: DataFrame, cols: Sequence[str], order_by: Sequence[ColumnLike], keys: Sequence[str] = (),
                  frame: str = "rows") -> DataFrame:
    """Cumulative sums: a row frame (null rows stay null, as in pandas) or SQL's range frame (ties included)."""
    base = _w(keys, order_by)
    w = (base.rowsBetween(Window.unboundedPreceding, 0) if frame == "rows"
         else base.rangeBetween(Window.unboundedPreceding, 0))
    out = df
    for c in cols:
        total = F.sum(c).over(w)
        out = out.withColumn(f"{c}_running", F.when(F.col(c).isNotNull(), total) if frame == "rows" else total)
    return out


def partition_aggregate(df: DataFrame, keys: Sequence[str], col: str, func: str = "max", ignore=None,
                        name: str | None = None) -> DataFrame:
    """A whole-group maximum or sum on every row, optionally ignoring a sentinel value.

    Computed as a keyed aggregate (combined map-side) joined back on the keys, not
    as a window: a key holding most rows is never sorted in one task, and the
    one-row-per-key side is broadcast or skew-split by adaptive execution.
    """
    c = F.col(col) if ignore is None else F.when(F.col(col) != F.lit(ignore), F.col(col))
    agg = {"max": F.max, "min": F.min, "sum": F.sum, "avg": F.avg}[func](c)
    target = name or f"{col}_{func}"
    if not keys:
        return df.withColumn(target, df.agg(agg).scalar())
    per_key = df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(agg.alias("_agg"))
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = e if cond is None else cond & e
    return df.join(per_key, cond, "left").select(*df.columns, F.col("_agg").alias(target))


def scale_to_max(df: DataFrame, col: str, top: float = 100.0, keys: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """value / maximum * top; the maximum is a scalar subquery, or a per-group aggregate joined back on its keys."""
    target = name or f"{col}_scaled"
    if not keys:
        peak = df.agg(F.max(col)).scalar()
        return df.withColumn(target, F.try_divide(F.col(col), peak) * top)
    return partition_aggregate(df, keys, col, "max", name="_peak").withColumn(target, F.try_divide(F.col(col), F.col("_peak")) * top).drop("_peak")


def lag_difference(df: DataFrame, col: str, periods: int, order_by: Sequence[ColumnLike], keys: Sequence[str] = ()) -> DataFrame:
    """The value ``periods`` rows earlier and the difference to it, per group."""
    w = _w(keys, order_by)
    prev = F.lag(col, periods).over(w)
    return df.withColumn(f"{col}_lag{periods}", prev).withColumn(f"{col}_diff{periods}", F.col(col) - prev)


def percent_change(df: DataFrame, cols: Sequence[str], order_by: Sequence[ColumnLike], keys: Sequence[str] = ()) -> DataFrame:
    """x / previous x - 1; null (not an error) when the previous value is 0 or null."""
    w = _w(keys, order_by)
    out = df
    for c in cols:
        out = out.withColumn(f"{c}_pct_change", F.try_divide(F.col(c), F.lag(c, 1).over(w)) - 1)
    return out


def rebase_to_date(df: DataFrame, cols: Sequence[str], date_col: str, base, keys: Sequence[str] = ()) -> DataFrame:
    """x / x on the base date - 1, per group."""
    w = _w(keys)
    out = df
    for c in cols:
        at_base = F.max(F.when(F.col(date_col) == F.lit(base), F.col(c))).over(w)
        out = out.withColumn(f"{c}_rebased", F.try_divide(F.col(c), at_base) - 1)
    return out


def change_from_first(df: DataFrame, col: str, order_by: Sequence[ColumnLike], keys: Sequence[str] = (),
                      skip_null: bool = True) -> DataFrame:
    """Absolute and relative change from each group's first value (first non-null, or first row)."""
    w = _w(keys, order_by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first(col, ignorenulls=skip_null).over(w)
    return df.withColumn(f"{col}_from_first", F.col(col) - first).withColumn(
        f"{col}_rel_first", F.try_divide(F.col(col), first) - 1
    )


def rolling_stats(df: DataFrame, col: str, n: int, order_by: Sequence[ColumnLike], keys: Sequence[str] = ()) -> DataFrame:
    """Trailing n-row mean and sample deviation, null until the frame holds n values."""
    w = _w(keys, order_by).rowsBetween(1 - n, 0)
    full = F.count(col).over(w) == n
    return df.withColumn(f"{col}_rolling_mean", F.when(full, F.avg(col).over(w))).withColumn(
        f"{col}_rolling_std", F.when(full, F.stddev_samp(col).over(w))
    )


def forward_fill(df: DataFrame, cols: Sequence[str], order_by: Sequence[ColumnLike], keys: Sequence[str] = ()) -> DataFrame:
    """Carry the last non-null value down."""
    w = _w(keys, order_by).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in cols:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return out


def _bucket_of(col: str, width: float, kind: str) -> Column:
    """Bucket number of an order column: fixed-width time spans (seconds) or numeric ranges."""
    if kind == "time":
        return F.floor(ntz_micros(col) / int(width * 1_000_000))
    return F.floor(F.col(col) / width)


def _join_carried(rows: DataFrame, carried: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach what each (key, bucket) carries in; null keys are a group like any other."""
    names = {c: f"_c{i}" for i, c in enumerate([*keys, "_b"])}
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(other)) for c, other in names.items()])
    return rows.join(carried.withColumnsRenamed(names), same, "left").drop(*names.values())


def forward_fill_bucketed(df: DataFrame, cols: Sequence[str], order_by: Sequence[ColumnLike], keys: Sequence[str],
                          bucket_col: str, width: float, kind: str = "time") -> DataFrame:
    """Forward fill per key that stays parallel when one key holds most rows.

    The first ordering column must be ``bucket_col``. Pass one fills inside each
    (key, bucket) window; pass two gives every bucket the last value of the key's
    earlier buckets, from a table with one row per (key, bucket), and joins it
    back. A hot key is spread over as many tasks as it has buckets.
    """
    out = df.withColumn("_b", _bucket_of(bucket_col, width, kind))
    within = Window.partitionBy(*keys, "_b").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    order = F.struct(*[c if isinstance(c, Column) else F.col(c) for c in order_by])
    for c in cols:
        out = out.withColumn(f"_f_{c}", F.last(c, ignorenulls=True).over(within))
    ends = out.groupBy(*keys, "_b").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_e_{c}") for c in cols
    ])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, "_b", *[F.last(f"_e_{c}", ignorenulls=True).over(before).alias(f"_in_{c}") for c in cols])
    joined = _join_carried(out, carry, keys)
    for c in cols:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_f_{c}"), F.col(f"_in_{c}")))
    return joined.drop("_b", *[f"_f_{c}" for c in cols], *[f"_in_{c}" for c in cols])


def running_total_bucketed(df: DataFrame, cols: Sequence[str], order_by: Sequence[ColumnLike], keys: Sequence[str],
                           bucket_col: str, width: float, kind: str = "time") -> DataFrame:
    """Row-frame running totals per key, computed in (key, bucket) windows plus carried bucket totals.

    Same result as :func:`running_total` with the row frame (null rows stay null),
    without putting a hot key's rows in one task.
    """
    out = df.withColumn("_b", _bucket_of(bucket_col, width, kind))
    within = Window.partitionBy(*keys, "_b").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        out = out.withColumn(f"_s_{c}", F.sum(c).over(within))
    totals = out.groupBy(*keys, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_in_{c}")
                                         for c in cols])
    joined = _join_carried(out, carry, keys)
    for c in cols:
        joined = joined.withColumn(f"{c}_running", F.when(
            F.col(c).isNotNull(), F.coalesce(F.col(f"_s_{c}"), F.lit(0)) + F.coalesce(F.col(f"_in_{c}"), F.lit(0))))
    return joined.drop("_b", *[f"_s_{c}" for c in cols], *[f"_in_{c}" for c in cols])


def number_within_group_bucketed(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], bucket_col: str,
                                 width: float, kind: str = "time", name: str = "n") -> DataFrame:
    """Row numbers per key (1-based, in ``order_by`` order) as a running count over (key, bucket) windows."""
    counted = running_total_bucketed(df.withColumn("_one", F.lit(1)), ["_one"], order_by, keys, bucket_col, width, kind)
    return counted.withColumn(name, F.col("_one_running").cast("int")).drop("_one", "_one_running")
