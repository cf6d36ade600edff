"""Flattening nested records (parsed JSON) into flat, normalised columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Literal fixes applied to the start of a name part before camel case is split: provider
# keys such as "pM25" and "nO2" would otherwise split into "p_m25" and "n_o2".
NAME_FIXES = {"pM": "PM", "nO": "NO"}


def normalize_name(path: Sequence[str], strip_prefixes: Sequence[str] = ()) -> str:
    """Join a field path with '_', split camel case at lower-to-upper boundaries, lower-case.

    ``stationID`` -> ``station_id``; ``AQILast.PM25.value`` -> ``aqilast_pm25_value``;
    ``airQualityDataHourly.pM25`` -> ``air_quality_data_hourly_pm25``. A listed prefix
    is then removed (``aqilast_pm25_value`` -> ``pm25_value``).
    """
    parts = []
    for part in path:
        part = part.strip()
        for bad, good in NAME_FIXES.items():
            if part.startswith(bad):
                part = good + part[len(bad):]
        part = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", part)
        part = re.sub(r"[\s\-.]+", "_", part)
        parts.append(part)
    name = "_".join(parts).lower()
    for prefix in strip_prefixes:
        if name.startswith(prefix):
            name = name[len(prefix):]
    return name


def leaf_paths(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], DataType]]:
    """Leaf fields of a struct in declared (document) order; arrays stay whole leaves."""
    out: list[tuple[tuple[str, ...], DataType]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType):
            out += leaf_paths(field.dataType, path)
        else:
            out.append((path, field.dataType))
    return out


def ident(name: str) -> str:
    """A backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def flatten_record(
    df: DataFrame,
    record: str,
    schema: StructType,
    keep: Sequence[str] = (),
    strip_prefixes: Sequence[str] = (),
    drop_terms: Sequence[str] = (),
    skip: Sequence[str] = (),
) -> DataFrame:
    """Select every leaf of struct column ``record`` as a normalised top-level column.

    When two paths give the same name, the first in document order is kept. Columns
    whose name contains any of ``drop_terms`` (case-blind) are left out; an empty
    list drops nothing. ``skip`` names normalised columns not wanted at all. The
    projection is sent as SQL expressions in one call, however many leaves there are.
    """
    seen: set[str] = set()
    exprs: list[str] = [ident(k) for k in keep]
    terms = [t.lower() for t in drop_terms if t]
    for path, _dtype in leaf_paths(schema):
        name = normalize_name(path, strip_prefixes)
        if name in seen or name in skip or any(t in name for t in terms):
            seen.add(name)
            continue
        seen.add(name)
        exprs.append(".".join(ident(p) for p in (record, *path)) + " AS " + ident(name))
    return df.selectExpr(*exprs)


def blank_to_null_sql(x: str) -> str:
    """SQL: empty or all-blank text becomes null."""
    return f"CASE WHEN trim({x}) <> '' THEN {x} END"


def strict_number_sql(x: str, type_name: str, name: str) -> str:
    """SQL: text to a number, failing the job (whatever the ANSI setting) on text that is not one.

    Integer types go through double, so '12.0' is 12.
    """
    as_double = f"TRY_CAST({x} AS DOUBLE)"
    value = as_double if type_name == "double" else f"CAST({as_double} AS {type_name})"
    message = f"concat('not a number in {name}: ', {x})"
    return f"CASE WHEN {x} IS NOT NULL AND {as_double} IS NULL THEN CAST(raise_error({message}) AS {type_name}) ELSE {value} END"


def loose_number_sql(x: str, type_name: str) -> str:
    """SQL: text to a number after removing thousands separators; null when it is not one."""
    as_double = f"TRY_CAST(regexp_replace({x}, ',', '') AS DOUBLE)"
    return as_double if type_name == "double" else f"CAST({as_double} AS {type_name})"


def blank_to_null(c: Column) -> Column:
    """Empty or all-blank text becomes null."""
    return F.when(F.trim(c) != "", c)
