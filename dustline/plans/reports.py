"""Business reports over the store's order lines (``store_orders``).

Most reports first drop exact repeated export lines (``distinct``) and sum money
exactly: each amount is taken as a decimal with 4 places, the sum is rounded to
2 places. Every grouping is a keyed aggregate with map-side combine; ranked
reports use ``TakeOrderedAndProject``; reports that need a position for every row
use :func:`dustline.operators.ordering.add_row_id` instead of a one-partition
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.operators.aggregates import decimal_sum, group_shares
from dustline.operators.ordering import add_row_id, dedupe_keep_first, ntile_of_position, sample_rows, top_k
from dustline.operators.reshape import pivot_with_margins
from dustline.sources.tables import read_table

CATEGORIES = ["Furniture", "Office Supplies", "Technology"]
REGIONS = ["Central", "East", "South", "West"]


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_orders")


def tidy_segment(c="segment"):
    """Trimmed segment with each word capitalised ('consumer ' -> 'Consumer')."""
    return F.initcap(F.trim(F.col(c)))


def column_name(label: str) -> str:
    """Column name of a category or region label (lower case, spaces as underscores)."""
    return label.lower().replace(" ", "_")


# --- plain filters and flags -------------------------------------------------------------

def loss_lines(orders: DataFrame, region: str = "West") -> DataFrame:
    """Loss-making lines in one region; repeated lines stay repeated."""
    return orders.where((F.col("region") == region) & (F.col("profit") < 0)).select(
        "row_id", "order_id", "order_date", "customer_name", "product_name", "sales", "profit"
    )


def report_loss_lines(spark: SparkSession, tables_dir: str, region: str = "West") -> DataFrame:
    """Loss-making lines in one region; repeated lines stay repeated, over the tables in ``tables_dir``."""
    return loss_lines(_orders(spark, tables_dir), region)


def report_loss_lines_sql(spark: SparkSession, tables_dir: str, region: str = "West") -> DataFrame:
    """The same report asked through SQL on a temporary view, with a bound parameter."""
    _orders(spark, tables_dir).createOrReplaceTempView("store_orders_view")
    return spark.sql(
        "SELECT row_id, order_id, order_date, customer_name, product_name, sales, profit "
        "FROM store_orders_view WHERE region = :region AND profit < 0",
        args={"region": region},
    )


def late_shipments(orders: DataFrame, days: int = 3) -> DataFrame:
    """Goal date = order date + days; 'No' when shipped by then, else (or unshipped) 'Yes'."""
    goal = F.date_add("order_date", days)
    return orders.select(
        "row_id", "order_id", "order_date", "ship_date", goal.alias("goal_date"),
        F.when(F.col("ship_date") <= goal, F.lit("No")).otherwise(F.lit("Yes")).alias("late"),
    )


def report_late_shipments(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Goal date = order date + days; 'No' when shipped by then, else (or unshipped) 'Yes'.

    Tables are read from ``tables_dir``.
    """
    return late_shipments(_orders(spark, tables_dir), days)


# --- ranked reports ------------------------------------------------------------------------

def top_spenders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest exact sales total (ties by id), with their smallest name."""
    totals = orders.distinct().groupBy("customer_id").agg(
        decimal_sum("sales").alias("total_sales"), F.min("customer_name").alias("customer_name")
    )
    ranked = top_k(totals, k, [F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc()])
    return ranked.select("position", "customer_id", "customer_name", "total_sales")


def report_top_spenders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_spenders(_orders(spark, tables_dir), k)


def spend_by_category(orders: DataFrame, k: int = 10, categories: list[str] = CATEGORIES) -> DataFrame:
    """Customer x category spend, zero-filled, for the ``k`` customers with the largest total.

    The category levels are given, so the pivot is conditional aggregation in a
    single pass with no collect of distinct values.
    """
    cells = [
        F.coalesce(decimal_sum(F.when(F.col("category") == c, F.col("sales"))), F.lit(0).cast("decimal(18,2)"))
        .alias(column_name(c))
        for c in categories
    ]
    wide = orders.distinct().groupBy("customer_id").agg(*cells)
    total = sum((F.col(column_name(c)) for c in categories[1:]), F.col(column_name(categories[0])))
    wide = wide.withColumn("total", total.cast("decimal(18,2)"))
    head = top_k(wide, k, [F.col("total").desc(), F.col("customer_id").asc()], position=None)
    return head.select("customer_id", *[column_name(c) for c in categories], "total")


def report_spend_by_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Customer x category spend, zero-filled, for the ``k`` customers with the largest total.

    Tables are read from ``tables_dir``.
    """
    return spend_by_category(_orders(spark, tables_dir), k)


def best_sellers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest exact revenue, with their category (ties by name, category)."""
    revenue = orders.distinct().groupBy("product_name", "category").agg(decimal_sum("sales").alias("revenue"))
    ranked = top_k(
        revenue, k, [F.col("revenue").desc_nulls_last(), F.col("product_name").asc(), F.col("category").asc()]
    )
    return ranked.select("position", "product_name", "category", "revenue")


def report_best_sellers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return best_sellers(_orders(spark, tables_dir), k)


# --- grouped totals ------------------------------------------------------------------------

SALES_GROUPINGS = {
    "payment": ["payment"],
    "category": ["category"],
    "weekday": ["weekday"],
    "month": ["month"],
    "region_segment": ["region", "segment"],
    "region_payment": ["region", "payment"],
    "category_month": ["category", "month"],
}
SALES_KEYS = ["payment", "category", "weekday", "month", "region", "segment"]


def sales_totals(orders: DataFrame) -> DataFrame:
    """Revenue and lines for seven groupings in one ``GROUPING SETS`` pass (one shuffle)."""
    base = orders.distinct().select(
        "payment", "category",
        F.date_format("order_date", "EEEE").alias("weekday"),
        F.date_format("order_date", "MMMM").alias("month"),
        "region", tidy_segment().alias("segment"), "sales",
    )
    sets = [[F.col(k) for k in keys] for keys in SALES_GROUPINGS.values()]
    agg = base.groupingSets(sets, *SALES_KEYS).agg(
        decimal_sum("sales").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id(*SALES_KEYS).alias("_gid"),
    )
    label = None
    for name, keys in SALES_GROUPINGS.items():
        gid = sum(1 << (len(SALES_KEYS) - 1 - i) for i, k in enumerate(SALES_KEYS) if k not in keys)
        label = (F.when(F.col("_gid") == gid, F.lit(name)) if label is None
                 else label.when(F.col("_gid") == gid, F.lit(name)))
    return agg.select(label.alias("grouping"), *SALES_KEYS, "revenue", "lines")


def report_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines for seven groupings in one ``GROUPING SETS`` pass (one shuffle).

    Tables are read from ``tables_dir``.
    """
    return sales_totals(_orders(spark, tables_dir))


def sales_averages(orders: DataFrame) -> DataFrame:
    """Mean unit price per category and mean order value per segment, tagged by grouping."""
    lines = orders.distinct()
    divisor = F.col("quantity") * (1 - F.col("discount"))
    unit = F.when(divisor != 0, F.try_divide(F.col("sales"), divisor))
    by_category = lines.groupBy("category").agg(F.avg(unit).alias("value")).select(
        F.lit("category").alias("grouping"), "category", F.lit(None).cast("string").alias("segment"), "value"
    )
    per_order = lines.groupBy(tidy_segment().alias("segment"), "order_id").agg(decimal_sum("sales").alias("t"))
    by_segment = per_order.where(F.col("t").isNotNull()).groupBy("segment").agg(
        F.avg(F.col("t").cast("double")).alias("value")
    ).select(F.lit("segment").alias("grouping"), F.lit(None).cast("string").alias("category"), "segment", "value")
    return by_category.unionByName(by_segment)


def report_sales_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per category and mean order value per segment, tagged by grouping.

    Tables are read from ``tables_dir``.
    """
    return sales_averages(_orders(spark, tables_dir))


def region_revenue(orders: DataFrame) -> DataFrame:
    """Order lines and exact revenue per region, repeated export lines counted once."""
    return orders.distinct().groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"), decimal_sum("sales").alias("revenue")
    )


def report_region_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_revenue(_orders(spark, tables_dir))


def region_monthly(orders: DataFrame, year: int = 2025) -> DataFrame:
    """Lines and revenue per region and yyyyMM month of one year; the date range reaches the scan."""
    in_year = orders.where(
        (F.col("order_date") >= F.lit(f"{year}-01-01").cast("date"))
        & (F.col("order_date") < F.lit(f"{year + 1}-01-01").cast("date"))
    )
    return in_year.distinct().groupBy("region", F.date_format("order_date", "yyyyMM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), decimal_sum("sales").alias("revenue")
    )


def report_region_monthly(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Lines and revenue per region and yyyyMM month of one year; the date range reaches the scan.

    Tables are read from ``tables_dir``.
    """
    return region_monthly(_orders(spark, tables_dir), year)


def category_share(orders: DataFrame) -> DataFrame:
    """Lines per (category, sub-category) and their share of all lines."""
    return group_shares(orders.distinct(), ["category", "sub_category"])


def report_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_share(_orders(spark, tables_dir))


def open_orders(orders: DataFrame) -> DataFrame:
    """Customers with lines not yet shipped, and how many such lines."""
    return orders.where(F.col("ship_date").isNull()).distinct().groupBy("customer_id", "customer_name").agg(
        F.count(F.lit(1)).alias("open_lines")
    )


def report_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_orders(_orders(spark, tables_dir))


def single_region_products(orders: DataFrame) -> DataFrame:
    """Products whose lines carry exactly one region (min = max, no distinct-count shuffle)."""
    per = orders.distinct().groupBy("product_name").agg(
        F.min("region").alias("region"), F.max("region").alias("_max"), F.count(F.lit(1)).alias("lines"),
        F.count("region").alias("_nn"),
    )
    return per.where((F.col("region") == F.col("_max")) & (F.col("_nn") > 0)).select(
        "product_name", "region", "lines"
    )


def report_single_region_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose lines carry exactly one region (min = max, no distinct-count shuffle).

    Tables are read from ``tables_dir``.
    """
    return single_region_products(_orders(spark, tables_dir))


def prolific_customers(orders: DataFrame, minimum: int = 35, key: str = "customer_name") -> DataFrame:
    """Names with at least ``minimum`` distinct orders; grouping by name merges namesakes."""
    per = orders.groupBy(key).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers")
    )
    return per.where(F.col("orders") >= minimum)


def report_prolific_customers(spark: SparkSession, tables_dir: str, minimum: int = 35) -> DataFrame:
    """Names with at least ``minimum`` distinct orders; grouping by name merges namesakes.

    Tables are read from ``tables_dir``.
    """
    return prolific_customers(_orders(spark, tables_dir), minimum)


def ship_durations(orders: DataFrame) -> DataFrame:
    """Days from order to shipment per shipped order, longest first, with a global position."""
    per = orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.max("ship_date").alias("ship_date")
    ).where(F.col("ship_date").isNotNull())
    per = per.withColumn("days", F.datediff("ship_date", "order_date").cast("int"))
    ranked = add_row_id(per, [F.col("days").desc(), F.col("order_id").asc()], "position", start=1)
    return ranked.select("position", "order_id", "order_date", "ship_date", "days")


def report_ship_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order to shipment per shipped order, longest first, with a global position.

    Tables are read from ``tables_dir``.
    """
    return ship_durations(_orders(spark, tables_dir))


def monthly_running(orders: DataFrame) -> DataFrame:
    """Monthly revenue and its running total; the window runs over the month table only."""
    months = orders.distinct().groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.coalesce(decimal_sum("sales"), F.lit(0).cast("decimal(18,2)")).alias("revenue")
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("running", F.sum("revenue").over(w).cast("decimal(18,2)"))


def report_monthly_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and its running total; the window runs over the month table only.

    Tables are read from ``tables_dir``.
    """
    return monthly_running(_orders(spark, tables_dir))


def quartile_summary(orders: DataFrame, segments: int = 4) -> DataFrame:
    """Orders cut into equal-count segments by total (largest first), with count and mean per segment."""
    totals = orders.distinct().groupBy("order_id").agg(
        F.coalesce(decimal_sum("sales"), F.lit(0).cast("decimal(18,2)")).alias("total")
    )
    ranked = add_row_id(totals, [F.col("total").desc(), F.col("order_id").asc()], "_pos", total="_n")
    seg = ranked.withColumn("segment", ntile_of_position(F.col("_pos"), F.col("_n"), segments))
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("total").cast("double")).alias("mean_total"),
        F.min(F.col("total").cast("double")).alias("min_total"),
        F.max(F.col("total").cast("double")).alias("max_total"),
    )


def report_quartile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders cut into equal-count segments by total (largest first), with count and mean per segment.

    Tables are read from ``tables_dir``.
    """
    return quartile_summary(_orders(spark, tables_dir))


# --- pivots --------------------------------------------------------------------------------

def share_down(orders: DataFrame, regions: list[str] = REGIONS) -> DataFrame:
    """Category rows x region columns; each cell as a percentage of its region's revenue."""
    cells = orders.distinct().groupBy("category", "region").agg(
        decimal_sum("sales").cast("double").alias("rev")
    )
    # The cell table holds one row per (category, region), so these windows run over a bounded table.
    everything = Window.partitionBy()
    wide = cells.groupBy("category").agg(
        *[F.max(F.when(F.col("region") == r, F.col("rev"))).alias(f"_{column_name(r)}") for r in regions]
    )
    for r in regions:
        name = column_name(r)
        total = F.sum(F.col(f"_{name}")).over(everything)
        wide = wide.withColumn(
            name, F.when(F.coalesce(total, F.lit(0.0)) != 0, 100 * F.coalesce(F.col(f"_{name}"), F.lit(0.0)) / total)
        )
    return wide.select("category", *[column_name(r) for r in regions])


def report_pivot_share_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category rows x region columns; each cell as a percentage of its region's revenue.

    Tables are read from ``tables_dir``.
    """
    return share_down(_orders(spark, tables_dir))


def share_across(orders: DataFrame, categories: list[str] = CATEGORIES) -> DataFrame:
    """Region rows x category columns with a row total, percentages of it and their sum."""
    cells = [
        F.coalesce(decimal_sum(F.when(F.col("category") == c, F.col("sales"))).cast("double"), F.lit(0.0))
        .alias(column_name(c))
        for c in categories
    ]
    wide = orders.distinct().groupBy("region").agg(*cells)
    names = [column_name(c) for c in categories]
    wide = wide.withColumn("total", sum((F.col(n) for n in names[1:]), F.col(names[0])))
    for n in names:
        wide = wide.withColumn(f"pct_{n}", F.when(F.col("total") != 0, 100 * F.col(n) / F.col("total")))
    return wide.withColumn("pct_sum", sum((F.col(f"pct_{n}") for n in names[1:]), F.col(f"pct_{names[0]}")))


def report_pivot_share_across(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region rows x category columns with a row total, percentages of it and their sum.

    Tables are read from ``tables_dir``.
    """
    return share_across(_orders(spark, tables_dir))


def profit_pivot_with_totals(orders: DataFrame, categories: list[str] = CATEGORIES) -> DataFrame:
    """Mean profit by region x category with 'All' margins from the base rows."""
    return pivot_with_margins(
        orders.distinct().where(F.col("profit").isNotNull()),
        index="region", column="category", value="profit", levels=categories, func=F.avg,
    )


def report_pivot_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean profit by region x category with 'All' margins from the base rows, over the tables in ``tables_dir``."""
    return profit_pivot_with_totals(_orders(spark, tables_dir))


def segment_delay_crosstab(orders: DataFrame) -> DataFrame:
    """Lines by segment x ship delay with 'All' margins, as shares of all lines (long form)."""
    base = orders.distinct().select(
        tidy_segment().alias("segment"),
        F.when(F.col("ship_date").isNull(), F.lit("unshipped"))
        .otherwise(F.datediff("ship_date", "order_date").cast("string")).alias("delay"),
    )
    cube = base.cube("segment", "delay").agg(
        F.count(F.lit(1)).alias("lines"), F.grouping("segment").alias("_gs"), F.grouping("delay").alias("_gd")
    )
    labelled = cube.select(
        F.when(F.col("_gs") == 1, F.lit("All")).otherwise(F.col("segment")).alias("segment"),
        F.when(F.col("_gd") == 1, F.lit("All")).otherwise(F.col("delay")).alias("delay"),
        "lines",
        F.max(F.when((F.col("_gs") == 1) & (F.col("_gd") == 1), F.col("lines"))).over(Window.partitionBy()).alias("_all"),
    )
    return labelled.select("segment", "delay", "lines", (F.col("lines") / F.col("_all")).alias("share"))


def report_crosstab_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines by segment x ship delay with 'All' margins, as shares of all lines (long form).

    Tables are read from ``tables_dir``.
    """
    return segment_delay_crosstab(_orders(spark, tables_dir))


# --- row-level operators -------------------------------------------------------------------

def report_sample_orders(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, every row equally likely.

    Tables are read from ``tables_dir``.
    """
    return sample_rows(_orders(spark, tables_dir), n, seed)


def global_row_numbers(orders: DataFrame) -> DataFrame:
    """Zero-based position of every line in (order date, row id) order, repeats included."""
    ranked = add_row_id(orders.select("row_id", "order_date"), [F.col("order_date"), F.col("row_id")], "position")
    return ranked.select("position", "row_id", "order_date")


def report_global_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_row_numbers(_orders(spark, tables_dir))


def report_dedupe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = _orders(spark, tables_dir)
    return dedupe_keep_first(orders, ["row_id"]).select(*orders.columns)


# --- DuckDB statements of the reports (default parameters), over views named as the tables ---

_DEC = "round(sum(CAST(sales AS DECIMAL(18,4))), 2)::DECIMAL(18,2)"
_DISTINCT = "(SELECT DISTINCT * FROM store_orders)"

REPORT_LOSS_LINES_SQL = """
SELECT row_id, order_id, order_date, customer_name, product_name, sales, profit
FROM store_orders WHERE region = 'West' AND profit < 0
"""

REPORT_LATE_SHIPMENTS_SQL = """
SELECT row_id, order_id, order_date, ship_date, order_date + 3 AS goal_date,
       CASE WHEN ship_date <= order_date + 3 THEN 'No' ELSE 'Yes' END AS late
FROM store_orders
"""

REPORT_TOP_SPENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_id) AS INTEGER) AS position,
       customer_id, customer_name, total_sales
FROM (SELECT customer_id, min(customer_name) AS customer_name, {_DEC} AS total_sales
      FROM {_DISTINCT} GROUP BY customer_id)
ORDER BY total_sales DESC NULLS LAST, customer_id LIMIT 10
"""

REPORT_SPEND_BY_CATEGORY_SQL = f"""
WITH c AS (
  SELECT customer_id,
    COALESCE(round(sum(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE category = 'Furniture'), 2), 0)::DECIMAL(18,2) AS furniture,
    COALESCE(round(sum(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE category = 'Office Supplies'), 2), 0)::DECIMAL(18,2) AS office_supplies,
    COALESCE(round(sum(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE category = 'Technology'), 2), 0)::DECIMAL(18,2) AS technology
  FROM {_DISTINCT} GROUP BY customer_id)
SELECT customer_id, furniture, office_supplies, technology,
       (furniture + office_supplies + technology)::DECIMAL(18,2) AS total
FROM c ORDER BY total DESC, customer_id LIMIT 10
"""

REPORT_BEST_SELLERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name, category) AS INTEGER) AS position,
       product_name, category, revenue
FROM (SELECT product_name, category, {_DEC} AS revenue FROM {_DISTINCT} GROUP BY product_name, category)
ORDER BY revenue DESC NULLS LAST, product_name, category LIMIT 10
"""

REPORT_SALES_TOTALS_SQL = f"""
WITH b AS (
  SELECT payment, category, dayname(order_date) AS weekday, monthname(order_date) AS month, region,
         array_to_string(list_transform(string_split(trim(segment), ' '),
                         lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment, sales
  FROM {_DISTINCT})
SELECT 'payment' AS grouping, payment, NULL AS category, NULL AS weekday, NULL AS month, NULL AS region, NULL AS segment, {_DEC} AS revenue, count(*) AS lines FROM b GROUP BY payment
UNION ALL SELECT 'category', NULL, category, NULL, NULL, NULL, NULL, {_DEC}, count(*) FROM b GROUP BY category
UNION ALL SELECT 'weekday', NULL, NULL, weekday, NULL, NULL, NULL, {_DEC}, count(*) FROM b GROUP BY weekday
UNION ALL SELECT 'month', NULL, NULL, NULL, month, NULL, NULL, {_DEC}, count(*) FROM b GROUP BY month
UNION ALL SELECT 'region_segment', NULL, NULL, NULL, NULL, region, segment, {_DEC}, count(*) FROM b GROUP BY region, segment
UNION ALL SELECT 'region_payment', payment, NULL, NULL, NULL, region, NULL, {_DEC}, count(*) FROM b GROUP BY region, payment
UNION ALL SELECT 'category_month', NULL, category, NULL, month, NULL, NULL, {_DEC}, count(*) FROM b GROUP BY category, month
"""

REPORT_SALES_AVERAGES_SQL = f"""
WITH b AS (
  SELECT *, array_to_string(list_transform(string_split(trim(segment), ' '),
                            lambda w: upper(w[1]) || lower(w[2:])), ' ') AS seg FROM {_DISTINCT})
SELECT 'category' AS grouping, category, NULL AS segment,
       avg(CASE WHEN quantity * (1 - discount) <> 0 THEN sales / (quantity * (1 - discount)) END) AS value
FROM b GROUP BY category
UNION ALL
SELECT 'segment', NULL, seg, avg(t::DOUBLE)
FROM (SELECT seg, order_id, {_DEC} AS t FROM b GROUP BY seg, order_id) WHERE t IS NOT NULL GROUP BY seg
"""

REPORT_REGION_REVENUE_SQL = f"""
SELECT region, count(*) AS lines, {_DEC} AS revenue FROM {_DISTINCT} GROUP BY region
"""

REPORT_REGION_MONTHLY_SQL = f"""
SELECT region, strftime(order_date, '%Y%m') AS month, count(*) AS lines, {_DEC} AS revenue
FROM {_DISTINCT} WHERE year(order_date) = 2025 GROUP BY region, month
"""

REPORT_CATEGORY_SHARE_SQL = f"""
SELECT category, sub_category, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share
FROM {_DISTINCT} GROUP BY category, sub_category
"""

REPORT_OPEN_ORDERS_SQL = f"""
SELECT customer_id, customer_name, count(*) AS open_lines FROM {_DISTINCT}
WHERE ship_date IS NULL GROUP BY customer_id, customer_name
"""

REPORT_SINGLE_REGION_PRODUCTS_SQL = f"""
SELECT product_name, min(region) AS region, count(*) AS lines FROM {_DISTINCT}
GROUP BY product_name HAVING count(DISTINCT region) = 1
"""

REPORT_PROLIFIC_CUSTOMERS_SQL = """
SELECT customer_name, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM store_orders GROUP BY customer_name HAVING count(DISTINCT order_id) >= 35
"""

REPORT_SHIP_DURATIONS_SQL = """
SELECT row_number() OVER (ORDER BY days DESC, order_id) AS position, order_id, order_date, ship_date, days
FROM (SELECT order_id, min(order_date) AS order_date, max(ship_date) AS ship_date,
             CAST(max(ship_date) - min(order_date) AS INTEGER) AS days
      FROM store_orders GROUP BY order_id HAVING max(ship_date) IS NOT NULL)
"""

REPORT_MONTHLY_RUNNING_SQL = f"""
SELECT month, revenue, sum(revenue) OVER (ORDER BY month)::DECIMAL(18,2) AS running
FROM (SELECT strftime(order_date, '%Y-%m') AS month, COALESCE({_DEC}, 0)::DECIMAL(18,2) AS revenue
      FROM {_DISTINCT} GROUP BY month)
"""

REPORT_QUARTILE_SUMMARY_SQL = f"""
SELECT CAST(seg AS INTEGER) AS segment, count(*) AS orders, avg(total::DOUBLE) AS mean_total,
       min(total::DOUBLE) AS min_total, max(total::DOUBLE) AS max_total
FROM (SELECT total, ntile(4) OVER (ORDER BY total DESC, order_id) AS seg
      FROM (SELECT order_id, COALESCE({_DEC}, 0)::DECIMAL(18,2) AS total FROM {_DISTINCT} GROUP BY order_id))
GROUP BY seg
"""

PIVOT_SHARE_DOWN_SQL = f"""
WITH c AS (SELECT category, region, {_DEC}::DOUBLE AS rev FROM {_DISTINCT} GROUP BY category, region),
t AS (SELECT region, sum(rev) AS tot FROM c GROUP BY region),
cats AS (SELECT DISTINCT category FROM c)
SELECT cats.category,
  (SELECT CASE WHEN tot = 0 THEN NULL ELSE 100 * COALESCE((SELECT rev FROM c WHERE c.category = cats.category AND c.region = 'Central'), 0) / tot END FROM t WHERE region = 'Central') AS central,
  (SELECT CASE WHEN tot = 0 THEN NULL ELSE 100 * COALESCE((SELECT rev FROM c WHERE c.category = cats.category AND c.region = 'East'), 0) / tot END FROM t WHERE region = 'East') AS east,
  (SELECT CASE WHEN tot = 0 THEN NULL ELSE 100 * COALESCE((SELECT rev FROM c WHERE c.category = cats.category AND c.region = 'South'), 0) / tot END FROM t WHERE region = 'South') AS south,
  (SELECT CASE WHEN tot = 0 THEN NULL ELSE 100 * COALESCE((SELECT rev FROM c WHERE c.category = cats.category AND c.region = 'West'), 0) / tot END FROM t WHERE region = 'West') AS west
FROM cats
"""

PIVOT_SHARE_ACROSS_SQL = f"""
WITH w AS (
  SELECT region,
    COALESCE(round(sum(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE category = 'Furniture'), 2)::DOUBLE, 0) AS furniture,
    COALESCE(round(sum(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE category = 'Office Supplies'), 2)::DOUBLE, 0) AS office_supplies,
    COALESCE(round(sum(CAST(sales AS DECIMAL(18,4))) FILTER (WHERE category = 'Technology'), 2)::DOUBLE, 0) AS technology
  FROM {_DISTINCT} GROUP BY region),
t AS (SELECT *, furniture + office_supplies + technology AS total FROM w),
p AS (SELECT *, CASE WHEN total <> 0 THEN 100 * furniture / total END AS pct_furniture,
                CASE WHEN total <> 0 THEN 100 * office_supplies / total END AS pct_office_supplies,
                CASE WHEN total <> 0 THEN 100 * technology / total END AS pct_technology FROM t)
SELECT *, pct_furniture + pct_office_supplies + pct_technology AS pct_sum FROM p
"""

PIVOT_WITH_TOTALS_SQL = f"""
WITH b AS (SELECT region, category, profit FROM {_DISTINCT} WHERE profit IS NOT NULL),
g AS (SELECT COALESCE(region, 'All') AS r, COALESCE(category, 'All') AS c, avg(profit) AS v
      FROM b GROUP BY CUBE (region, category))
SELECT r AS region,
  max(v) FILTER (WHERE c = 'Furniture') AS furniture,
  max(v) FILTER (WHERE c = 'Office Supplies') AS office_supplies,
  max(v) FILTER (WHERE c = 'Technology') AS technology,
  max(v) FILTER (WHERE c = 'All') AS "all"
FROM g GROUP BY r
"""

CROSSTAB_NORMALIZED_SQL = f"""
WITH b AS (
  SELECT array_to_string(list_transform(string_split(trim(segment), ' '),
                         lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment,
         CASE WHEN ship_date IS NULL THEN 'unshipped' ELSE CAST(ship_date - order_date AS VARCHAR) END AS delay
  FROM {_DISTINCT}),
g AS (SELECT CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS segment,
             CASE WHEN grouping(delay) = 1 THEN 'All' ELSE delay END AS delay, count(*) AS lines
      FROM b GROUP BY CUBE (segment, delay))
SELECT segment, delay, lines, lines / (SELECT count(*) FROM b) AS share FROM g
"""

GLOBAL_ROW_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY order_date, row_id) - 1 AS position, row_id, order_date FROM store_orders
"""
