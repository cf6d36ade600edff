"""Global order, top-k, keep-first de-duplication and exact-size sampling.

None of these uses a window without partition keys over a large table: global
positions come from a materialised sort plus per-partition offsets, top-k uses
``TakeOrderedAndProject``, and de-duplication is a keyed ``min_by`` aggregate that
combines map-side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustline.session import work_dir

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def add_row_id(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str = "position", start: int = 0, total: str | None = None
) -> DataFrame:
    """Gap-free position for every row following ``order_by`` (which should be a total order).

    Two passes instead of a one-partition window: the globally sorted rows are
    checkpointed to the shared work folder so partition contents are fixed; a
    count per partition (one row per partition, a bounded table) gives each
    partition's carry-in offset, which is broadcast; the position is that offset
    plus the row's index inside its partition, read off
    ``monotonically_increasing_id``. With ``total``, the row count of the whole
    input is added as that column, from the same bounded table.
    """
    work_dir(df.sparkSession)
    ordered = df.orderBy(*_cols(order_by)).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    # One row per partition of the checkpointed data: bounded by its partition count.
    joined = tagged.join(F.broadcast(offsets), "_pid")
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = joined.withColumn(name, (F.col("_off") + local_index + F.lit(start)).cast("bigint"))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_pid", "_mid", "_off", "_total")


def top_k(df: DataFrame, k: int, order_by: Sequence[ColumnLike], position: str | None = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, with a 1-based position.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps its own
    top k, so only k rows per task cross the network. The position window runs on
    those k rows only.
    """
    head = df.orderBy(*_cols(order_by)).limit(k)
    if position is None:
        return head
    return head.withColumn(position, F.row_number().over(Window.orderBy(*_cols(order_by))).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order_by: Sequence[ColumnLike], rank: str = "rank") -> DataFrame:
    """At most ``k`` rows per group; Spark plans a ``WindowGroupLimit`` below the window."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def sort_key_nulls_last(cols: Sequence[str]) -> Column:
    """A struct that orders ascending by ``cols`` in turn with nulls after values."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*parts)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the first when sorted by ``order_cols`` ascending, nulls last.

    A keyed ``min_by`` aggregate: partial aggregation runs before the shuffle, so a
    key repeated millions of times sends one row per task, not all its copies.
    """
    cols = df.columns
    order_cols = list(order_cols) if order_cols is not None else [c for c in cols if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), sort_key_nulls_last(order_cols)).alias("_row"))
    return picked.select("_row.*")


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, every row equally likely.

    A row's key is a hash of the seed, its content and, for copies of a row, a number;
    the ``n`` smallest keys win (``TakeOrderedAndProject``). The same seed and rows
    give the same sample, however the rows are split over files.
    """
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    each = copies.withColumn("_copy", F.explode(F.expr("sequence(1L, _n)")))
    return each.orderBy(F.xxhash64(F.lit(seed), "_copy", *df.columns), *df.columns).limit(n).select(*df.columns)


def ntile_of_position(position: Column, count: Column, n: int) -> Column:
    """Segment 1..n of a 0-based position among ``count`` rows; the first ``count % n`` segments get one more."""
    size = F.floor(count / n)
    rem = count % n
    big = rem * (size + 1)
    return F.when(position < big, F.floor(position / (size + 1)) + 1).otherwise(
        rem + F.floor((position - big) / size) + 1
    ).cast("int")


def sort_rows(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True, position: str | None = "position") -> DataFrame:
    """Sort by several keys with mixed directions, nulls last either way (as pandas); optionally number the rows."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)]
    if position:
        return add_row_id(df, order, position).select(position, *df.columns)
    return df.orderBy(*order)


def head_tail(df: DataFrame, order_by: Sequence[ColumnLike], head: int = 5, tail: int = 0) -> DataFrame:
    """The first ``head`` and last ``tail`` rows in ``order_by`` order (each a top-k, no full sort)."""
    cols = _cols(order_by)
    parts = []
    if head:
        parts.append(df.orderBy(*cols).limit(head))
    if tail:
        reversed_order = [c.desc() for c in cols] if all(isinstance(c, Column) for c in cols) else cols
        parts.append(df.orderBy(*reversed_order).limit(tail))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_with_ties(df: DataFrame, k: int, by: str, keys: Sequence[str] = (), largest: bool = True) -> DataFrame:
    """Every row ranked within the first ``k`` (SQL RANK), so rows tied at the cut-off all stay."""
    order = F.col(by).desc() if largest else F.col(by).asc()
    if keys:
        return df.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(order))).where(F.col("rank") <= k)
    # Without keys: the k-th value (from a top-k) is the cut-off; only rows reaching it are ranked.
    kth = df.where(F.col(by).isNotNull()).orderBy(order).limit(k).agg((F.min if largest else F.max)(by)).scalar()
    kept = df.where(F.col(by) >= kth) if largest else df.where(F.col(by) <= kth)
    return kept.withColumn("rank", F.rank().over(Window.orderBy(order)))


def first_non_null_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """After ordering, the first non-null value of each column separately (values may come from different rows)."""
    order = F.struct(*[F.col(c) for c in order_by])
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in others])


def shuffle_rows(df: DataFrame, key: Sequence[str], seed: int, name: str = "position") -> DataFrame:
    """A seeded random permutation with new zero-based positions (hash of seed and key, then row ids)."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return add_row_id(df.withColumn("_h", h), [F.col("_h"), *[F.col(k) for k in key]], name).drop("_h")


def split_by_fraction(df: DataFrame, fraction: float, order_by: Sequence[ColumnLike], keys: Sequence[str] = (),
                      rounding: str = "round", name: str = "split") -> DataFrame:
    """Leading share of rows (per group) is 'train', the rest 'test': round (half to even) or floor of fraction*n."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by)) if keys else None
    if keys:
        pos = F.row_number().over(w)
        n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        ranked = df.withColumn("_pos", pos).withColumn("_n", n)
    else:
        ranked = add_row_id(df, order_by, "_pos", start=1, total="_n")
    cut = F.expr(f"bround({fraction} * _n, 0)") if rounding == "round" else F.expr(f"floor({fraction} * _n)")
    return ranked.withColumn(name, F.when(F.col("_pos") <= cut, F.lit("train")).otherwise(F.lit("test"))).drop("_pos", "_n")


def assign_random_label(df: DataFrame, key: Sequence[str], labels: Sequence[str], seed: int, name: str = "label") -> DataFrame:
    """A label chosen uniformly per row from a hash of the seed and the row key (repeatable)."""
    h = F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in key])), 1, 15), 16, 10)
    idx = F.pmod(h.cast("bigint"), F.lit(len(labels)))
    return df.withColumn(name, F.get(F.array(*[F.lit(x) for x in labels]), idx.cast("int")))


def union_all(frames: Sequence[DataFrame], tag: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns are null; optionally tag the origin."""
    out = None
    for i, f in enumerate(frames):
        part = f.withColumn(tag, F.lit(names[i] if names else i)) if tag else f
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def forward_fill_global(df: DataFrame, col: str, order_by: Sequence[ColumnLike], bucket_rows: int = 1_000_000) -> DataFrame:
    """Carry the last non-null value of ``col`` down the whole table in ``order_by`` order, without a one-partition window.

    Two passes: rows get global positions and are cut into buckets of
    ``bucket_rows`` consecutive positions; a window fills within each bucket; each
    bucket's carry-in is the last value of earlier buckets, from a table with one
    row per bucket (bounded, broadcast).
    """
    ranked = add_row_id(df, order_by, "_pos").withColumn("_b", F.floor(F.col("_pos") / bucket_rows))
    within = Window.partitionBy("_b").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    filled = ranked.withColumn("_f", F.last(col, ignorenulls=True).over(within))
    # One row per bucket from here on: the last value each bucket ends with, shifted to the next bucket.
    last_per_bucket = ranked.where(F.col(col).isNotNull()).groupBy("_b").agg(F.max_by(col, "_pos").alias("_last"))
    shifted = last_per_bucket.select((F.col("_b") + 1).alias("_b"), F.col("_last").alias("_prev"))
    running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    lookup = ranked.select("_b").distinct().join(shifted, "_b", "left").select(
        "_b", F.last("_prev", ignorenulls=True).over(running).alias("_in")
    )
    out = filled.join(F.broadcast(lookup), "_b", "left")
    return out.withColumn(col, F.coalesce(F.col("_f"), F.col("_in"))).drop("_pos", "_b", "_f", "_in")
