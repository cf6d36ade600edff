"""Wide and long summaries of store orders and customers over several measures at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.operators.quantiles import numeric_profile
from dustline.operators.reshape import pivot_measures
from dustline.session import new_run_dir
from dustline.sources.tables import read_table

REGIONS = ["Central", "East", "South", "West"]
NUMBER_COLUMNS = ["quantity", "discount", "sales", "profit"]
MISSING_COMPANY = "End Customer"


def order_pivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and mean of sales and profit per sub-category and region in one wide table, with grand totals.

    Repeated export lines count once. Totals are taken over the lines themselves, so a
    total mean is not a mean of means; cells without a value are 0.
    """
    lines = read_table(spark, tables_dir, "store_orders").distinct()
    return pivot_measures(lines, "sub_category", "region", ["sales", "profit"], ["sum", "mean"], REGIONS,
                          total="Grand Total", fill=0.0)


ORDER_PIVOT_MEASURES_SQL = "WITH o AS (SELECT DISTINCT * FROM store_orders)\nSELECT " + ",\n       ".join([
    "CASE WHEN grouping(sub_category) = 1 THEN 'Grand Total' ELSE sub_category END AS sub_category", *[
        f"coalesce({function}({value}){where}, 0) AS {name}_{value}_{region}"
        for name, function in (("sum", "sum"), ("mean", "avg")) for value in ("sales", "profit")
        for region, where in [*[(r.lower(), f" FILTER (WHERE region = '{r}')") for r in REGIONS], ("all", "")]]
]) + "\nFROM o GROUP BY ROLLUP (sub_category)"


def order_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, quartiles and range of all number columns of the order lines, per sub-category.

    Repeated export lines count once.
    """
    lines = read_table(spark, tables_dir, "store_orders").distinct()
    return numeric_profile(lines, ["sub_category"], NUMBER_COLUMNS)


ORDER_NUMERIC_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * FROM store_orders),
m AS (""" + " UNION ALL ".join(
    f"SELECT sub_category, '{c}' AS measure, CAST({c} AS DOUBLE) AS v FROM o" for c in NUMBER_COLUMNS) + """)
SELECT sub_category, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM m GROUP BY ALL
"""


def customer_segments(customers: DataFrame) -> DataFrame:
    """Customers with ``segment`` and a filled ``company``: those without one are 'B2B', the others 'B2C'.

    The labels are the business's own. Only null is a missing company; blank text is one.
    """
    return customers.withColumn("segment", F.when(F.col("company").isNull(), "B2B").otherwise("B2C")).fillna(
        MISSING_COMPANY, ["company"])


def report_customer_segments(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Customers per country, in any case, and segment; the labelled customer list is written under ``root``."""
    path = f"{root or new_run_dir(spark, 'customer-segments')}/customers"
    customer_segments(read_table(spark, tables_dir, "store_customers")).write.parquet(path)
    return spark.read.parquet(path).groupBy(F.lower("country").alias("country"), "segment").agg(
        F.count("*").alias("customers"))


REPORT_CUSTOMER_SEGMENTS_SQL = """
SELECT lower(country) AS country, CASE WHEN company IS NULL THEN 'B2B' ELSE 'B2C' END AS segment, count(*) AS customers
FROM store_customers GROUP BY ALL
"""
