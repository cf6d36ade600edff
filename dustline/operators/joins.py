"""Joins: chains of equi-joins, left lookups, semi / anti joins, current-version keys and outer alignment.

The algorithm is Catalyst's choice: sort-merge for two large sides, broadcast
when adaptive execution measures one side under the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_chain(df: DataFrame, steps: Sequence[tuple[DataFrame, Column | str | Sequence[str]]],
               extra: Column | None = None) -> DataFrame:
    """Inner equi-joins one after another, each on a column list (USING) or a condition (ON)."""
    out = df
    for other, on in steps:
        out = out.join(other, on, "inner")
    return out.where(extra) if extra is not None else out


def join_left(df: DataFrame, other: DataFrame, left_on: Sequence[str], right_on: Sequence[str]) -> DataFrame:
    """Left lookup keeping unmatched rows; key names may differ (right keys are dropped)."""
    renamed = other
    for r in right_on:
        renamed = renamed.withColumnRenamed(r, f"_r_{r}")
    cond = None
    for lk, rk in zip(left_on, right_on):
        e = F.col(lk) == F.col(f"_r_{rk}")
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, "left").drop(*[f"_r_{r}" for r in right_on])


def join_current_version(facts: DataFrame, dim: DataFrame, keys: Sequence[str], key_column: str = "station_info_id",
                         current: str = "is_current") -> DataFrame:
    """Attach the surrogate key of the current dimension row; unmatched facts stay with a null key."""
    cur = dim.where(F.col(current)).select(key_column, *[F.col(k).alias(f"_d_{k}") for k in keys])
    cond = None
    for k in keys:
        e = F.col(k) == F.col(f"_d_{k}")
        cond = e if cond is None else cond & e
    base = facts.drop(key_column) if key_column in facts.columns else facts
    return base.join(cur, cond, "left").drop(*[f"_d_{k}" for k in keys])


def join_semi(df: DataFrame, other: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Rows with a match (``IN (subquery)``), each kept once."""
    return df.join(other, on, "left_semi")


def join_anti(df: DataFrame, other: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Rows without a match."""
    return df.join(other, on, "left_anti")


def join_anti_null_safe(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows without a match, where null keys equal null keys."""
    right = other.select(*[F.col(k).alias(f"_o_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_o_{k}"))
        cond = e if cond is None else cond & e
    return df.join(right, cond, "left_anti")


def align_columns(frames: Sequence[tuple[str, DataFrame]], on: Sequence[str]) -> DataFrame:
    """Put frames side by side, outer-aligned on explicit keys; value columns get the frame's prefix."""
    out = None
    for prefix, frame in frames:
        renamed = frame.select(*on, *[F.col(c).alias(f"{prefix}_{c}") for c in frame.columns if c not in on])
        out = renamed if out is None else out.join(renamed, list(on), "full")
    return out
