"""Pivots with margins, strict pivots and melts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.operators.aggregates import AGGREGATES


def level_name(level: str) -> str:
    """Column name for a pivot level: lower case, spaces and dashes as '_'."""
    return level.strip().lower().replace(" ", "_").replace("-", "_")


def pivot_with_margins(
    df: DataFrame,
    index: str,
    column: str,
    value: str,
    levels: Sequence[str],
    func: Callable[[Column], Column] = F.avg,
    label: str = "All",
) -> DataFrame:
    """Aggregating pivot with a margin row and column, both computed from the base rows.

    One ``CUBE`` pass computes every cell and margin (so a margin mean is a mean of
    lines, not of cell means); the pivot then regroups the small cube output.
    """
    cube = df.cube(index, column).agg(
        func(F.col(value)).alias("_v"), F.grouping(index).alias("_gi"), F.grouping(column).alias("_gc")
    )
    row = F.when(F.col("_gi") == 1, F.lit(label)).otherwise(F.col(index)).alias(index)
    cells = [
        F.max(F.when((F.col("_gc") == 0) & (F.col(column) == lvl), F.col("_v"))).alias(level_name(lvl))
        for lvl in levels
    ]
    margin = F.max(F.when(F.col("_gc") == 1, F.col("_v"))).alias(level_name(label))
    return cube.groupBy(row).agg(*cells, margin)


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Wide to long: one row per input row and value column; nulls and NaN kept."""
    return df.unpivot(list(ids), list(values), name, value)


def pivot_strict(df: DataFrame, index: Sequence[str], column: str, value: str, levels: Sequence) -> DataFrame:
    """Long to wide with no aggregation: a repeated (index, column) cell fails the job."""
    cells = []
    for lvl in levels:
        hit = F.col(column) == F.lit(lvl)
        cells.append(
            F.when(F.count_if(hit) > 1, F.raise_error(F.lit(f"repeated cell for {lvl}")).cast("string"))
            .otherwise(F.max(F.when(hit, F.col(value)).cast("string"))).cast(df.schema[value].dataType)
            .alias(level_name(str(lvl)))
        )
    return df.groupBy(*index).agg(*cells)


def pivot_table(df: DataFrame, index: Sequence[str], column: str, value: str, levels: Sequence,
                func: Callable[[Column], Column] = F.avg, fill=None) -> DataFrame:
    """Aggregating pivot (mean by default); one column for each of ``levels``; optional fill for empty cells."""
    cells = [func(F.when(F.col(column) == F.lit(lvl), F.col(value))).alias(level_name(str(lvl))) for lvl in levels]
    out = df.groupBy(*index).agg(*cells)
    return out.fillna(fill) if fill is not None else out


def crosstab(df: DataFrame, rows: str, column: str, levels: Sequence, totals: bool = True,
             label: str = "All") -> DataFrame:
    """Contingency counts (0 for empty cells) with optional row and column totals."""
    cells = [F.count_if(F.col(column) == F.lit(lvl)).cast("bigint").alias(level_name(str(lvl))) for lvl in levels]
    if not totals:
        return df.groupBy(rows).agg(*cells)
    cube = df.rollup(rows).agg(*cells, F.count(F.lit(1)).alias(level_name(label)), F.grouping(rows).alias("_g"))
    return cube.select(F.when(F.col("_g") == 1, F.lit(label)).otherwise(F.col(rows).cast("string")).alias(rows),
                       *[level_name(str(lvl)) for lvl in levels], level_name(label))


def crosstab_values(df: DataFrame, rows: str, column: str, value: str, levels: Sequence,
                    func: Callable[[Column], Column] = F.sum, totals: bool = True, label: str = "All") -> DataFrame:
    """Sum, mean or max of a value per cell (null when empty), margins from the base rows."""
    if totals:
        return pivot_with_margins(df, rows, column, value, levels, func, label)
    return pivot_table(df, [rows], column, value, levels, func)


def stack_panel(df: DataFrame, ids: Sequence[str], measures: Sequence[str], entities: Sequence[str],
                sep: str = "_", entity: str = "entity") -> DataFrame:
    """Columns named <measure><sep><entity> become one row per entity with a column per measure."""
    rows = F.array(*[
        F.struct(F.lit(e).alias(entity), *[F.col(f"{m}{sep}{e}").alias(m) for m in measures]) for e in entities
    ])
    return df.select(*ids, F.inline(rows))


def pivot_measures(df: DataFrame, index: str, column: str, values: Sequence[str], functions: Sequence[str],
                   levels: Sequence, total: str | None = None, fill=None) -> DataFrame:
    """Pivot of several values by several functions, in one pass: columns <function>_<value>_<level> and ..._all.

    ``functions`` are names from ``AGGREGATES``. The ``all`` columns cover every row of
    an index value, also those of other levels. ``total`` adds a row of that name over
    all rows, aggregated from the rows themselves.
    """
    cells = [AGGREGATES[function](F.when(F.col(column) == F.lit(level), F.col(value)) if level is not None else F.col(value))
             .alias(f"{function}_{value}_{'all' if level is None else level_name(str(level)).lower()}")
             for function in functions for value in values for level in [*levels, None]]
    if total is None:
        out = df.groupBy(index).agg(*cells)
    else:
        out = df.rollup(index).agg(F.grouping(index).alias("_total"), *cells).withColumn(
            index, F.when(F.col("_total") == 1, F.lit(total)).otherwise(F.col(index))).drop("_total")
    return out if fill is None else out.fillna(fill)
