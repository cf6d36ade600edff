"""Aggregates with exact money arithmetic, shares, profiles and density estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnLike) -> Column:
    """A floating amount as a decimal with 4 places (half away from zero)."""
    return _col(c).cast("decimal(18,4)")


def decimal_sum(c: ColumnLike, scale: int = 2) -> Column:
    """Exact sum of amounts taken to 4 places, rounded to ``scale`` places half away from zero.

    Null amounts add nothing; a group of only nulls sums to null.
    """
    return F.round(F.sum(money(c)), scale).cast(f"decimal(18,{scale})")


def share_of_total(df: DataFrame, value: str, name: str = "share") -> DataFrame:
    """``value / sum(value)`` over an aggregated (hence bounded) table."""
    return df.withColumn(name, F.col(value) / F.sum(value).over(Window.partitionBy()))


def group_shares(df: DataFrame, keys: Sequence[str], name: str = "lines", share: str = "share") -> DataFrame:
    """Row count per group and its fraction of all rows."""
    return share_of_total(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), name, share)


def quantiles_exact(c: ColumnLike, probs: Sequence[float]) -> Column:
    """Interpolated quantiles (order statistic at ``p*(n-1)``), as an array in ``probs`` order."""
    return F.percentile(_col(c), F.array(*[F.lit(float(p)) for p in probs]))


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Pearson correlation; null (not an error) when either column is constant or n < 2."""
    return F.try_divide(F.regr_sxy(_col(y), _col(x)), F.sqrt(F.regr_sxx(_col(y), _col(x)) * F.regr_syy(_col(y), _col(x))))


# --- general aggregates ------------------------------------------------------------------------

AGGREGATES = {
    "count": F.count, "sum": F.sum, "mean": F.avg, "median": F.median, "min": F.min, "max": F.max,
    "first": lambda c: F.first(c, ignorenulls=True), "std": F.stddev_samp, "nunique": F.count_distinct,
}


def aggregate_columns(df: DataFrame, cols: Sequence[str], funcs: Sequence[str] = ("sum", "mean", "count"),
                      zero_sum: bool = True) -> DataFrame:
    """Whole-table aggregates per column in one row; a sum of only nulls is 0 when ``zero_sum`` (pandas rule)."""
    out = []
    for c in cols:
        for f in funcs:
            e = AGGREGATES[f](F.col(c))
            if f == "sum" and zero_sum:
                e = F.coalesce(e, F.lit(0))
            out.append(e.alias(f"{c}_{f}"))
    return df.agg(*out)


def group_aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str]],
                    keep_null_keys: bool = True) -> DataFrame:
    """Aggregates by key, partial then final; pandas drops null keys, so ``keep_null_keys=False`` does too."""
    base = df if keep_null_keys else df.dropna(subset=list(keys))
    return base.groupBy(*keys).agg(*[AGGREGATES[f](F.col(c)).alias(f"{c}_{f}") for c, f in measures])


def group_having(df: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str]], condition: Column) -> DataFrame:
    """Grouped aggregates filtered on an aggregate (SQL HAVING)."""
    return group_aggregate(df, keys, measures).where(condition)


def count_distinct(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Exact distinct non-null count per column, whole table or per group."""
    aggs = [F.count_distinct(F.col(c)).alias(f"{c}_distinct") for c in cols]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows (or value combinations); null counts as a value."""
    return (df.select(*cols) if cols else df).distinct()


def value_counts(df: DataFrame, col: str, normalize: bool = False, keep_null: bool = True) -> DataFrame:
    """Frequency of each value (null included unless asked) and optionally its share.

    The total is counted apart, so that any number of distinct values stays spread over tasks.
    """
    base = df if keep_null else df.where(F.col(col).isNotNull())
    counts = base.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = base.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("count") / total) if normalize else counts


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row holding each table's row count, from scalar subqueries."""
    first = next(iter(tables.values()))
    return first.sparkSession.range(1).select(
        *[t.agg(F.count(F.lit(1))).scalar().alias(name) for name, t in tables.items()]
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties to the smallest) and its count."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("cv")).select("cv.column", "cv.value").where(F.col("value").isNotNull())
    freq = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return freq.groupBy("column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every column pair on pairwise-complete rows, long form, optionally per group."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = [pearson(a, b).alias(f"{a}__{b}") for a, b in pairs]
    wide = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"{a}__{b}").alias("r")) for a, b in pairs
    ]))
    return wide.select(*keys, rows.alias("p")).select(*keys, "p.x", "p.y", "p.r")


def harmonic_mean(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """n / sum(1/x) per column; 0 when any value is 0; null for negative values or no values."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(
            F.when(F.count_if(x == 0) > 0, F.lit(0.0)).when(F.count_if(x < 0) > 0, F.lit(None))
            .otherwise(F.try_divide(F.count(x), F.sum(F.try_divide(F.lit(1.0), x)))).alias(f"{c}_hmean")
        )
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
