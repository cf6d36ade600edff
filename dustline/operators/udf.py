"""A user's own Python functions, run vectorised over Arrow batches (pandas UDFs), never row at a time.

Use these only where no native expression exists; each keeps Spark's
partitioning: scalar functions run inside the stage, grouped functions after one
shuffle on the keys (each group must fit in one task's memory).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dustline.session import ship_package


def map_values(df: DataFrame, cols: Sequence[str], fn: Callable[[pd.Series], pd.Series], type_name: str,
               suffix: str = "") -> DataFrame:
    """Apply a Series-to-Series function to each column (replacing it, or adding ``<col><suffix>``)."""
    ship_package(df.sparkSession)
    udf = pandas_udf(fn, type_name)
    return df.withColumns({f"{c}{suffix}": udf(F.col(c)) for c in cols})


def map_rows(df: DataFrame, cols: Sequence[str], fn: Callable[[pd.DataFrame], pd.Series], type_name: str,
             name: str) -> DataFrame:
    """Apply a function of whole rows (a pandas DataFrame of ``cols``) to produce one column."""

    def run(s: pd.DataFrame) -> pd.Series:
        return fn(s)

    ship_package(df.sparkSession)
    udf = pandas_udf(run, type_name)
    return df.withColumn(name, udf(F.struct(*[F.col(c) for c in cols])))


def reduce_groups(df: DataFrame, keys: Sequence[str], cols: Sequence[str], fn: Callable[[pd.Series], float],
                  type_name: str = "double") -> DataFrame:
    """A custom reducer per group and column, nulls included.

    Spark gathers each group's values into an array; Python gets many groups in one
    batch, since handing them over one by one costs more than reducing a small group.
    """
    ship_package(df.sparkSession)

    @pandas_udf(type_name)
    def reduce(groups: pd.Series) -> pd.Series:
        return pd.Series([fn(pd.Series(values)) for values in groups])

    # An array of each value keeps nulls, which collect_list leaves out.
    gathered = df.groupBy(*keys).agg(*[F.flatten(F.collect_list(F.array(c))).alias(f"{c}_reduced") for c in cols])
    return gathered.select(*keys, *[reduce(f"{c}_reduced").alias(f"{c}_reduced") for c in cols])


def apply_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Split by key, apply a pandas function to each group, combine (``applyInPandas``)."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(fn, schema)
