"""Projection and schema shaping: choose, rename, normalise, conform and derive columns.

All of these are metadata work on ``df.columns`` / ``df.schema`` plus one ``select``;
nothing touches the rows until the plan runs, and column pruning reaches the scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               NumericType, ShortType, StringType, TimestampNTZType, TimestampType)

from dustline.operators.nested import normalize_name


def quote(name: str) -> str:
    """Backtick-quote a column name holding spaces, dots or other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, names: Sequence[str] | None = None, span: tuple[str, str] | None = None,
                   positions: Sequence[int] | slice | None = None, drop: bool = False, sort: bool = False) -> DataFrame:
    """Pick (or with ``drop`` remove) columns by name, by inclusive name range, or by position / stride."""
    cols = list(df.columns)
    chosen: list[str] = []
    if names is not None:
        chosen += [c for c in names if c in cols]
    if span is not None:
        i, j = cols.index(span[0]), cols.index(span[1])
        chosen += cols[min(i, j):max(i, j) + 1]
    if positions is not None:
        chosen += cols[positions] if isinstance(positions, slice) else [cols[p] for p in positions]
    if names is None and span is None and positions is None:
        chosen = cols
    if drop:
        chosen = [c for c in cols if c not in chosen]
    if sort:
        chosen = sorted(chosen)
    return df.select(*[F.col(quote(c)) for c in chosen])


def select_matching(df: DataFrame, pattern: str, mode: str = "contains") -> DataFrame:
    """Columns whose name contains, starts with, ends with or (regex) matches ``pattern``."""
    tests: dict[str, Callable[[str], bool]] = {
        "contains": lambda c: pattern in c,
        "startswith": lambda c: c.startswith(pattern),
        "endswith": lambda c: c.endswith(pattern),
        "regex": lambda c: re.search(pattern, c) is not None,
    }
    return df.select(*[F.col(quote(c)) for c in df.columns if tests[mode](c)])


TYPE_FAMILIES = {
    "number": (NumericType,),
    "integer": (IntegerType, LongType, ShortType),
    "floating": (DoubleType, FloatType, DecimalType),
    "text": (StringType,),
    "boolean": (BooleanType,),
    "temporal": (DateType, TimestampType, TimestampNTZType),
}


def select_by_type(df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Columns of the given type families (number, integer, floating, text, boolean, temporal)."""
    wanted = tuple(t for k in kinds for t in TYPE_FAMILIES[k])
    return df.select(*[F.col(quote(f.name)) for f in df.schema.fields if isinstance(f.dataType, wanted)])


def rename_columns(df: DataFrame, mapping: Mapping[str | int, str]) -> DataFrame:
    """Rename by name or by position; names not present are ignored."""
    cols = list(df.columns)
    new = list(cols)
    for key, target in mapping.items():
        if isinstance(key, int) and -len(cols) <= key < len(cols):
            new[key] = target
        elif key in cols:
            new[cols.index(key)] = target
    return df.toDF(*new)


def normalize_names(df: DataFrame, strip_prefixes: Sequence[str] = (), dots: str = "_") -> DataFrame:
    """Normalise every column name: camel case and separators to '_', lower case, optional prefix removed."""
    names = []
    for c in df.columns:
        c2 = c.replace(".", dots)
        names.append(normalize_name((c2,), strip_prefixes))
    return df.toDF(*names)


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first of several columns sharing a name (positional, so duplicates stay addressable)."""
    seen: set[str] = set()
    keep: list[int] = []
    for i, c in enumerate(df.columns):
        if c not in seen:
            seen.add(c)
            keep.append(i)
    tmp = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return tmp.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in keep])


def keep_priority_column(df: DataFrame, candidates: Sequence[str], name: str | None = None) -> DataFrame:
    """Keep the first candidate column present (optionally renamed) and drop the other candidates."""
    present = [c for c in candidates if c in df.columns]
    if not present:
        return df
    out = df.drop(*present[1:])
    return out.withColumnRenamed(present[0], name) if name else out


def drop_pii_columns(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Drop columns whose name contains any term, ignoring case; an empty list drops nothing."""
    lowered = [t.lower() for t in terms if t]
    return df.select(*[F.col(quote(c)) for c in df.columns if not any(t in c.lower() for t in lowered)])


def conform(df: DataFrame, add: Mapping[str, Column] | None = None, select: Sequence[str] | None = None,
            casts: Mapping[str, str] | None = None, strict: bool = True) -> DataFrame:
    """Add constant or derived columns, select, then cast. A missing column fails; a bad value fails when strict."""
    out = df.withColumns(dict(add)) if add else df
    if select is not None:
        missing = [c for c in select if c not in out.columns]
        if missing:
            raise ValueError(f"missing columns: {missing}")
        out = out.select(*[F.col(quote(c)) for c in select])
    for c, t in (casts or {}).items():
        col = F.col(quote(c))
        if strict:
            bad = col.isNotNull() & col.try_cast(t).isNull()
            out = out.withColumn(c, F.when(bad, F.raise_error(F.lit(f"bad value for {c} as {t}"))).otherwise(col.cast(t)))
        else:
            out = out.withColumn(c, col.try_cast(t))
    return out


def cast_to_warehouse_types(df: DataFrame, date_columns: Sequence[str] | None = None) -> DataFrame:
    """Reduce types to DATE (by column name), DATETIME, FLOAT, INTEGER and otherwise STRING.

    Booleans become integers. A column is a date when its name ends with ``_date``
    (or is listed); timestamps stay timestamps.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        t = f.dataType
        is_date = (date_columns is not None and f.name in date_columns) or f.name.lower().endswith("_date")
        if is_date:
            cols.append(c.try_cast("date").alias(f.name))
        elif isinstance(t, (TimestampType, TimestampNTZType)):
            cols.append(c.alias(f.name))
        elif isinstance(t, (DoubleType, FloatType, DecimalType)):
            cols.append(c.cast("double").alias(f.name))
        elif isinstance(t, (IntegerType, LongType, ShortType, BooleanType)):
            cols.append(c.cast("bigint").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def linear_score(df: DataFrame, weights: Mapping[str, float], offset: float = 0.0, name: str = "score") -> DataFrame:
    """offset + sum of weight * column, e.g. engagement = likes + 5 comments + 20 shares."""
    expr = F.lit(float(offset))
    for c, w in weights.items():
        expr = expr + F.lit(float(w)) * F.col(quote(c))
    return df.withColumn(name, expr)


def classify(df: DataFrame, rules: Sequence[tuple[Column, str]], default: str | None = None,
             name: str = "label") -> DataFrame:
    """The first matching condition names the row; otherwise ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def row_reduce(df: DataFrame, cols: Sequence[str], how: str = "sum", name: str | None = None) -> DataFrame:
    """Across columns per row: sum or mean skipping nulls, non-null count, or harmonic mean."""
    arr = F.filter(F.array(*[F.col(quote(c)).cast("double") for c in cols]), lambda x: x.isNotNull())
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    if how == "sum":
        expr = total
    elif how == "mean":
        expr = F.when(n > 0, total / n)
    elif how == "count":
        expr = n.cast("bigint")
    elif how == "harmonic":
        inv = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.try_divide(F.lit(1.0), x))
        expr = F.when(F.exists(arr, lambda x: x == 0), F.lit(0.0)).when(n > 0, n / inv)
    else:
        raise ValueError(how)
    return df.withColumn(name or f"row_{how}", expr)
