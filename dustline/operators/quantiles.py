"""Exact quantiles by rank, for columns with more distinct values than one task should hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.operators.ordering import add_row_id


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probabilities: Sequence[float]) -> DataFrame:
    """Per group, ``quantiles``: one value for each probability, null for a group without values.

    Linear interpolation between the order statistics around position ``p * (n - 1)``.
    All values are sorted over all partitions at once and numbered, so a group may be
    of any size; only the rows at the positions asked for are joined. Null values don't
    count; NaN is larger than any number. Null is a group like any other.
    """
    keys = [f"_group_{i}" for i in range(len(groups))]
    rows = df.select(*[F.col(c).alias(key) for c, key in zip(groups, keys)], F.col(value).cast("double").alias("_value"))
    placed = add_row_id(rows.where("_value IS NOT NULL"), [*keys, "_value"], "_at").checkpoint()
    sizes = placed.groupBy(*keys).agg(F.min("_at").alias("_start"), F.count("*").alias("_n"))
    asked = sizes.select("*", F.posexplode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("_which", "_p")).select(
        *keys, "_which", (F.col("_p") * (F.col("_n") - 1)).alias("_place"), "_start")
    ends = asked.select(*keys, "_which", "_place", F.explode(F.array(
        F.struct((F.col("_start") + F.floor("_place")).alias("_at"), (1 - F.col("_place") % 1).alias("_weight")),
        F.struct((F.col("_start") + F.ceil("_place")).alias("_at"), (F.col("_place") % 1).alias("_weight")))).alias("_end")
    ).select(*keys, "_which", "_end.*").where("_weight > 0")
    found = ends.join(placed.select("_at", "_value"), "_at").groupBy(*keys, "_which").agg(
        F.sum(F.col("_weight") * F.col("_value")).alias("_quantile"))
    listed = F.sort_array(F.collect_list(F.struct("_which", "_quantile"))).alias("_found")
    if not keys:
        return found.agg(listed).select(F.when(F.size("_found") > 0, F.col("_found._quantile")).alias("quantiles"))
    lists = found.groupBy(*keys).agg(listed).select(F.struct(*keys).alias("_key"), F.col("_found._quantile").alias("quantiles"))
    return rows.select(*keys).distinct().join(lists, F.struct(*keys).eqNullSafe(F.col("_key")), "left").select(
        *[F.col(key).alias(c) for key, c in zip(keys, groups)], "quantiles")


def numeric_profile(df: DataFrame, groups: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and number column, as ``measure``: n, mean, std, min, q25, q50, q75 and max.

    Null values don't count; a group without values has n = 0 and nulls. ``std`` is the
    sample deviation, null for fewer than two values. Quartiles are exact.
    """
    long = df.select(*groups, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(groups), list(columns), "measure", "_value")
    value = F.col("_value")
    summary = long.groupBy(*groups, "measure").agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
        F.max(value).alias("max"))
    quartiles = exact_quantiles(long, [*groups, "measure"], "_value", [0.25, 0.5, 0.75])
    found = quartiles.select(F.struct(*groups, "measure").alias("_key"), "quantiles")
    return summary.join(found, F.struct(*groups, "measure").eqNullSafe(F.col("_key")), "left").select(
        *groups, "measure", "n", "mean", "std", "min",
        *[F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(("q25", "q50", "q75"))], "max")
