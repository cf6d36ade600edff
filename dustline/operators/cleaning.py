"""Missing values, recoding, categories, dummies and binning.

Statistics a rule needs (medians, means, modes, quantile edges, ranges) are one-row
aggregates used as scalar subqueries, and category vocabularies are bounded
distinct tables, so nothing is collected row by row and no cross join is made.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustline.operators.columns import quote
from dustline.operators.ordering import add_row_id, forward_fill_global
from dustline.operators.quantiles import exact_quantiles


def sentinels_to_null(df: DataFrame, values: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Whole text cells equal to a sentinel become null ('-1' does, '-1.0' does not)."""
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(~F.col(quote(c)).isin(*values), F.col(quote(c))) for c in cols})


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None, min_present: int | None = None) -> DataFrame:
    """Drop rows with any null, or with fewer than ``min_present`` values present."""
    if min_present is not None:
        return df.dropna(thresh=min_present, subset=list(subset) if subset else None)
    return df.dropna(how="any", subset=list(subset) if subset else None)


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column holding a null, decided by one count aggregate."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(quote(c))).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    row = counts.first()
    keep = [c for i, c in enumerate(df.columns) if row[f"_c{i}"] == row["_n"]]
    return df.select(*[F.col(quote(c)) for c in keep])


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls per column with a constant of any type (boolean, date, text, number)."""
    return df.withColumns({c: F.coalesce(F.col(quote(c)), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})


def impute(df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Fill nulls with the column's median, mean or mode (ties to the smallest), whole-table statistics."""
    stats = {}
    for c, how in strategies.items():
        col = F.col(quote(c))
        if how == "median":
            stats[c] = exact_quantiles(df, [], quote(c), [0.5]).select(F.get("quantiles", F.lit(0))).scalar()
        elif how == "mean":
            stats[c] = df.agg(F.avg(col)).scalar()
        elif how == "mode":
            freq = df.where(col.isNotNull()).groupBy(col.alias("v")).agg(F.count(F.lit(1)).alias("n"))
            stats[c] = freq.agg(F.min_by("v", F.struct((-F.col("n")).alias("n"), F.col("v")))).scalar()
        else:
            raise ValueError(how)
    return df.withColumns({c: F.coalesce(F.col(quote(c)), v.cast(df.schema[c].dataType) if strategies[c] == "mode" else v)
                           for c, v in stats.items()})


def promote_section_headers(df: DataFrame, label: str, marker: str, order_by: Sequence, keys: Sequence[str] = (),
                            category: str = "category") -> DataFrame:
    """Rows without a label are dropped; a row whose ``marker`` is null is a heading, copied down as a category."""
    labelled = df.where(F.col(label).isNotNull() & (F.trim(F.col(label)) != ""))
    heading = F.when(F.col(marker).isNull(), F.col(label))
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
        with_cat = labelled.withColumn(category, F.last(heading, ignorenulls=True).over(w))
    else:
        with_cat = forward_fill_global(labelled.withColumn(category, heading), category, order_by)
    return with_cat.where(F.col(marker).isNotNull())


def recode(df: DataFrame, cols: Sequence[str], mapping: Mapping, suffix: str = "") -> DataFrame:
    """Dictionary lookup per column; unmapped values and null give null."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    m = F.create_map(*pairs)
    return df.withColumns({f"{c}{suffix}": F.try_element_at(m, F.col(quote(c))) for c in cols})


def category_codes(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Zero-based codes of the distinct values in sorted order; null is -1."""
    vocab = df.select(F.col(quote(col)).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    # Codes are positions in the sorted vocabulary.
    codes = add_row_id(vocab, [F.col("_v")], "_code").withColumn("_code", F.col("_code").cast("int"))
    out = df.join(codes, F.col(quote(col)) == F.col("_v"), "left")
    return out.withColumn(name or f"{col}_code", F.coalesce(F.col("_code"), F.lit(-1))).drop("_v", "_code")


def ordered_category(df: DataFrame, col: str, levels: Sequence[str], name: str | None = None) -> DataFrame:
    """A given level order: values outside it become null with code -1; the code sorts rows by the levels."""
    arr = F.array(*[F.lit(x) for x in levels])
    code = (F.array_position(arr, F.col(quote(col))) - 1).cast("int")
    return df.withColumn(col, F.when(code >= 0, F.col(quote(col)))).withColumn(
        name or f"{col}_code", F.coalesce(code, F.lit(-1)))


def one_hot(df: DataFrame, col: str, levels: Sequence[str], prefix: str | None = None) -> DataFrame:
    """One 0/1 column per level in one projection; null gives all zeros."""
    p = prefix or col
    return df.withColumns({
        f"{p}_{str(v).strip().lower().replace(' ', '_')}": F.coalesce((F.col(quote(col)) == F.lit(v)).cast("int"), F.lit(0))
        for v in levels
    })


def multi_hot(df: DataFrame, cols: Sequence[str], sep: str, items: Sequence[str], prefix: str | None = None) -> DataFrame:
    """Delimited answers to sorted 0/1 columns (items trimmed); null gives all zeros."""
    out = df
    for c in cols:
        arr = F.filter(F.transform(F.split(F.col(quote(c)), sep), lambda x: F.trim(x)), lambda x: x != "")
        for item in sorted(items):
            name = f"{prefix or c}_{item.strip().lower().replace(' ', '_')}"
            out = out.withColumn(name, F.coalesce(F.array_contains(arr, item).cast("int"), F.lit(0)))
    return out


def bin_by_edges(c: Column, edges: Sequence[float], labels: Sequence[str] | None = None) -> Column:
    """Right-closed bins (a, b]; the top edge may be infinite; the lowest edge and outside values give null."""
    labels = list(labels) if labels is not None else [str(i) for i in range(1, len(edges))]
    expr = F.when(c.isNull() | (c <= edges[0]), F.lit(None).cast("string"))
    for upper, lab in zip(edges[1:], labels):
        expr = expr.when(F.lit(True) if math.isinf(upper) else (c <= upper), F.lit(lab))
    return expr


def bin_equal_width(df: DataFrame, col: str, bins: int | None = None, step: float | None = None,
                    name: str | None = None) -> DataFrame:
    """``bins`` right-closed bins over the data range with the minimum included (1-based), or fixed steps from 0."""
    c = F.col(quote(col))
    target = name or f"{col}_bin"
    if step is not None:
        return df.withColumn(target, F.when(c > 0, F.ceil(c / step)).cast("int"))
    stats = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    width = (hi - lo) / bins
    b = F.when(c.isNull(), F.lit(None)).when((hi == lo) | (c == lo), F.lit(1)).otherwise(
        F.least(F.ceil((c - lo) / width), F.lit(bins)))
    return df.withColumn(target, b.cast("int"))


def bin_by_quantile(df: DataFrame, col: str, q: int = 4, labels: Sequence[str] | None = None,
                    name: str | None = None) -> DataFrame:
    """Bins at interpolated quantile edges, right-closed with the minimum in the first bin; equal values share a bin."""
    c = F.col(quote(col))
    probs = [i / q for i in range(1, q)]
    edges = exact_quantiles(df, [], quote(col), probs).scalar()
    labels = list(labels) if labels is not None else [str(i) for i in range(1, q + 1)]
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for i in range(q - 1):
        expr = expr.when(c <= edges[i], F.lit(labels[i]))
    return df.withColumn(name or f"{col}_quantile", expr.otherwise(F.lit(labels[-1])))
