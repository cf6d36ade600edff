"""General table jobs over the star-schema sales tables (customer, orders, lineitem, part, supplier,
nation, region) and the events table: column shaping, filters, joins, aggregates, reshaping, windows,
ordering, binning and column functions.

Each job applies one operator from :mod:`dustline.operators` or :mod:`dustline.functions`
to whole tables and returns a lazy DataFrame; the DuckDB statements beside them state
the same results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from dustline.functions import strings as S
from dustline.functions.timeutil import to_bangkok_wall_clock
from dustline.operators import aggregates as A
from dustline.operators import cleaning as C
from dustline.operators import columns as P
from dustline.operators import filters as FL
from dustline.operators import joins as J
from dustline.operators import ordering as O
from dustline.operators import reshape as R
from dustline.operators import udf as U
from dustline.operators import windows as W
from dustline.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- projections and schema shaping ------------------------------------------------------------

def select_columns(spark, tables_dir):
    """Lineitem keys by name plus the price columns by inclusive name range."""
    df = _t(spark, tables_dir, "lineitem")
    return P.select_columns(df, names=["l_orderkey", "l_linenumber"], span=("l_quantity", "l_tax"))


SELECT_COLUMNS_SQL = "SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax FROM lineitem"


def select_matching(spark, tables_dir):
    """Lineitem columns whose names start with 'l_ship' or end with 'price'."""
    df = _t(spark, tables_dir, "lineitem")
    return P.select_matching(df, r"^l_ship|price$", "regex")


SELECT_MATCHING_SQL = "SELECT l_extendedprice, l_shipdate FROM lineitem"


def select_by_type(spark, tables_dir):
    """Part columns of the number type family only."""
    return P.select_by_type(_t(spark, tables_dir, "part"), ["number"])


SELECT_BY_TYPE_SQL = "SELECT p_partkey, p_size, p_retailprice FROM part"


def rename_columns(spark, tables_dir):
    """Customer columns renamed by name and by position; an unknown name is ignored."""
    return P.rename_columns(_t(spark, tables_dir, "customer"),
                            {0: "customer_key", "c_name": "name", "c_acctbal": "balance", "no_such_column": "x"})


RENAME_COLUMNS_SQL = ("SELECT c_custkey AS customer_key, c_name AS name, c_nationkey, c_acctbal AS balance, "
                      "c_mktsegment FROM customer")


def _pcd_records(spark, tables_dir):
    from dustline.plans.feeds import PCD_SCHEMA
    snaps = _t(spark, tables_dir, "feed_snapshots").where(F.col("data_owner") == "PCD")
    return snaps.select(F.explode(F.from_json("payload", PCD_SCHEMA).getField("stations")).alias("r")).select("r.*")


def normalize_names(spark, tables_dir):
    """PCD station records with provider key names (stationID, nameTH, AQILast ...) normalised."""
    return P.normalize_names(_pcd_records(spark, tables_dir).drop("AQILast"))


def drop_duplicate_columns(spark, tables_dir):
    """DPM records flattened with raw paths: two paths normalise to station_province_id; the first stays."""
    from dustline.plans.feeds import DPM_SCHEMA
    snaps = _t(spark, tables_dir, "feed_snapshots").where(F.col("data_owner") == "DPM")
    items = snaps.select(F.explode(F.from_json("payload", DPM_SCHEMA).getField("items")).alias("r"))
    flat = items.select(F.col("r.station.provinceId").alias("station.provinceId"),
                        F.col("r.station.province.id").alias("station.province.id"),
                        F.col("r.stationDevice.serialNumber").alias("stationDevice.serialNumber"))
    return P.drop_duplicate_columns(P.normalize_names(flat))


def keep_priority_column(spark, tables_dir):
    """The first present of several candidate balance columns is kept (here c_acctbal, renamed)."""
    return P.keep_priority_column(_t(spark, tables_dir, "customer"), ["c_balance_usd", "c_acctbal"], "balance")


def drop_pii_columns(spark, tables_dir):
    """Customer without name-bearing columns (case-blind term match)."""
    return P.drop_pii_columns(_t(spark, tables_dir, "customer"), ["NAME"])


DROP_PII_COLUMNS_SQL = "SELECT c_custkey, c_nationkey, c_acctbal, c_mktsegment FROM customer"


def conform(spark, tables_dir):
    """Events conformed: a source constant added, columns selected, value cast strictly to decimal."""
    return P.conform(_t(spark, tables_dir, "events"), add={"source": F.lit("events")},
                     select=["event_id", "ts", "event_type", "value", "source"], casts={"value": "decimal(12,2)"})


CONFORM_SQL = "SELECT event_id, ts, event_type, CAST(value AS DECIMAL(12,2)) AS value, 'events' AS source FROM events"


def cast_to_warehouse_types(spark, tables_dir):
    """Event columns reduced to warehouse types: date by name, timestamp, float, integer, else text."""
    return P.cast_to_warehouse_types(_t(spark, tables_dir, "events"))


def linear_score(spark, tables_dir):
    """Lineitem score = quantity + 5 * discount + 20 * tax (a weighted sum of columns)."""
    return P.linear_score(_t(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity",
                                                                   "l_discount", "l_tax"),
                          {"l_quantity": 1, "l_discount": 5, "l_tax": 20})


LINEAR_SCORE_SQL = ("SELECT l_orderkey, l_linenumber, l_quantity, l_discount, l_tax, "
                    "0.0 + l_quantity + 5 * l_discount + 20 * l_tax AS score FROM lineitem")


def classify(spark, tables_dir):
    """Customers labelled by balance: the first matching rule wins."""
    df = _t(spark, tables_dir, "customer")
    return P.classify(df, [(F.col("c_acctbal") < 0, "in debt"), (F.col("c_acctbal") < 5000, "standard")], "premium",
                      "tier")


CLASSIFY_SQL = ("SELECT *, CASE WHEN c_acctbal < 0 THEN 'in debt' WHEN c_acctbal < 5000 THEN 'standard' "
                "ELSE 'premium' END AS tier FROM customer")


def row_reduce(spark, tables_dir):
    """Per survey row: mean of the four scores, skipping nulls."""
    df = _t(spark, tables_dir, "survey_responses").select("response_id", "csi1", "csi2", "csi3", "csi4")
    return P.row_reduce(df, ["csi1", "csi2", "csi3", "csi4"], "mean", "csi_mean")


ROW_REDUCE_SQL = """
SELECT response_id, csi1, csi2, csi3, csi4,
  (COALESCE(csi1, 0) + COALESCE(csi2, 0) + COALESCE(csi3, 0) + COALESCE(csi4, 0))
  / NULLIF((csi1 IS NOT NULL)::INT + (csi2 IS NOT NULL)::INT + (csi3 IS NOT NULL)::INT + (csi4 IS NOT NULL)::INT, 0)
  AS csi_mean
FROM survey_responses
"""


# --- filters -------------------------------------------------------------------------------------

def filter_compare(spark, tables_dir):
    """Line items matching comparisons and a null test joined by AND and OR."""
    df = _t(spark, tables_dir, "lineitem")
    return FL.filter_compare(df, ((F.col("l_quantity") > 45) & (F.col("l_discount") <= 0.02))
                             | ((F.col("l_returnflag") == "R") & F.col("l_tax").isNull()))


FILTER_COMPARE_SQL = ("SELECT * FROM lineitem WHERE (l_quantity > 45 AND l_discount <= 0.02) "
                      "OR (l_returnflag = 'R' AND l_tax IS NULL)")


def filter_range(spark, tables_dir):
    """Orders placed in 1996 (half-open date range)."""
    df = _t(spark, tables_dir, "orders")
    return FL.filter_range(df, "o_orderdate", F.lit("1996-01-01").cast("timestamp_ntz"),
                           F.lit("1997-01-01").cast("timestamp_ntz"), "left")


FILTER_RANGE_SQL = ("SELECT * FROM orders WHERE o_orderdate >= TIMESTAMP '1996-01-01' "
                    "AND o_orderdate < TIMESTAMP '1997-01-01'")


def filter_in(spark, tables_dir):
    """Customers in a list of market segments, compared case-blind."""
    return FL.filter_in(_t(spark, tables_dir, "customer"), "c_mktsegment", ["building", "MACHINERY"], ignore_case=True)


FILTER_IN_SQL = "SELECT * FROM customer WHERE lower(c_mktsegment) IN ('building', 'machinery')"


def filter_like(spark, tables_dir):
    """Parts whose name is LIKE a pattern, case-blind."""
    return FL.filter_like(_t(spark, tables_dir, "part"), "p_name", "%RING%", ignore_case=True)


FILTER_LIKE_SQL = "SELECT * FROM part WHERE p_name ILIKE '%ring%'"


def filter_regex(spark, tables_dir):
    """Parts whose name matches a regular expression at its start."""
    return FL.filter_regex(_t(spark, tables_dir, "part"), "p_name", "red|blue", anchored=True)


FILTER_REGEX_SQL = "SELECT * FROM part WHERE regexp_matches(p_name, '^(?:red|blue)')"


def filter_valid_coordinates(spark, tables_dir):
    """Device-list rows with longitude in [-180, 180] and latitude in [-90, 90]."""
    from dustline.plans.feeds import valid_coordinates
    df = _t(spark, tables_dir, "nt_devices")
    return df.where(valid_coordinates(F.col("longitude"), F.col("latitude")))


FILTER_VALID_COORDINATES_SQL = ("SELECT * FROM nt_devices WHERE longitude BETWEEN -180 AND 180 "
                                "AND latitude BETWEEN -90 AND 90")


def lookup_by_key(spark, tables_dir):
    """Lineitem rows for two composite (return flag, line status) labels, some columns only."""
    return FL.lookup_by_key(_t(spark, tables_dir, "lineitem"), ["l_returnflag", "l_linestatus"],
                            [("R", "F"), ("N", "O")], ["l_orderkey", "l_returnflag", "l_linestatus", "l_quantity"])


LOOKUP_BY_KEY_SQL = ("SELECT l_orderkey, l_returnflag, l_linestatus, l_quantity FROM lineitem "
                     "WHERE (l_returnflag = 'R' AND l_linestatus = 'F') OR (l_returnflag = 'N' AND l_linestatus = 'O')")


def slice_by_label(spark, tables_dir):
    """Customers in key order from the one with the lowest balance to the one with the highest."""
    df = _t(spark, tables_dir, "customer")
    ends = df.agg(F.min_by("c_name", F.struct("c_acctbal", "c_custkey")).alias("lo"),
                  F.max_by("c_name", F.struct("c_acctbal", F.col("c_custkey") * -1)).alias("hi")).first()
    first, last = sorted([ends["lo"], ends["hi"]])
    return FL.slice_by_label(df, "c_name", first, last, [F.col("c_custkey")])


def slice_by_position(spark, tables_dir):
    """Orders by date after dropping the first tenth of rows (zero-based, end-exclusive positions)."""
    df = _t(spark, tables_dir, "orders")
    n = df.count()
    return FL.slice_by_position(df, [F.col("o_orderdate"), F.col("o_orderkey")], start=n // 10)


# --- joins ---------------------------------------------------------------------------------------

def join_chain(spark, tables_dir):
    """Customers with their nation and region names (two inner equi-joins)."""
    c, n, r = _t(spark, tables_dir, "customer"), _t(spark, tables_dir, "nation"), _t(spark, tables_dir, "region")
    out = J.join_chain(c, [(n, c["c_nationkey"] == n["n_nationkey"]), (r, n["n_regionkey"] == r["r_regionkey"])])
    return out.select("c_custkey", "c_name", "n_name", "r_name")


JOIN_CHAIN_SQL = """
SELECT c_custkey, c_name, n_name, r_name FROM customer JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
"""


def join_left(spark, tables_dir):
    """Orders with their customer's name and segment; orders without a customer keep nulls."""
    o = _t(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    c = _t(spark, tables_dir, "customer").select("c_custkey", "c_name", "c_mktsegment")
    return J.join_left(o, c, ["o_custkey"], ["c_custkey"])


JOIN_LEFT_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, c_name, c_mktsegment FROM orders LEFT JOIN customer ON o_custkey = c_custkey
"""


def join_current_version(spark, tables_dir):
    """Fact rows re-keyed to the current version of their station (unmatched rows keep a null key)."""
    reads = _t(spark, tables_dir, "station_reads")
    return J.join_current_version(reads, _t(spark, tables_dir, "station_info"), ["data_owner", "station_id"])


JOIN_CURRENT_VERSION_SQL = """
SELECT r.ingest_datetime, r.datetime, r.station_id, r.pm25_aqi, r.pm25_value, r.pm25_color_id, r.data_owner,
       s.station_info_id
FROM station_reads r LEFT JOIN station_info s
  ON s.is_current AND s.data_owner = r.data_owner AND s.station_id = r.station_id
"""


def join_cross(spark, tables_dir):
    """Every current station with each of 24 hourly slots (a generator, not a cross join)."""
    from dustline.plans.marts import DEFAULT_NOW, time_spine
    st = _t(spark, tables_dir, "station_info").where("is_current").select("station_info_id", "data_owner")
    return time_spine(st, DEFAULT_NOW)


JOIN_CROSS_SQL = """
SELECT station_info_id, data_owner, TIMESTAMP '2026-11-30 23:00:00' - k * INTERVAL 1 HOUR AS slot
FROM station_info, range(24) t(k) WHERE is_current
"""


def join_semi(spark, tables_dir):
    """Parts that appear on some line with quantity above 49 (IN subquery), each once."""
    big = _t(spark, tables_dir, "lineitem").where(F.col("l_quantity") > 49).select(F.col("l_partkey").alias("p_partkey"))
    return J.join_semi(_t(spark, tables_dir, "part"), big, "p_partkey")


JOIN_SEMI_SQL = "SELECT * FROM part WHERE p_partkey IN (SELECT l_partkey FROM lineitem WHERE l_quantity > 49)"


def join_anti(spark, tables_dir):
    """Customers without any order."""
    orders = _t(spark, tables_dir, "orders").select(F.col("o_custkey").alias("c_custkey"))
    return J.join_anti(_t(spark, tables_dir, "customer"), orders, "c_custkey")


JOIN_ANTI_SQL = "SELECT * FROM customer c WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)"


def align_columns(spark, tables_dir):
    """Daily event counts of two types side by side, outer-aligned on the day."""
    ev = _t(spark, tables_dir, "events").withColumn("day", F.to_date("ts"))
    clicks = ev.where(F.col("event_type") == "click").groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    views = ev.where(F.col("event_type") == "view").groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    return J.align_columns([("click", clicks), ("view", views)], ["day"])


ALIGN_COLUMNS_SQL = """
SELECT COALESCE(c.day, v.day) AS day, c.n AS click_n, v.n AS view_n
FROM (SELECT CAST(ts AS DATE) AS day, count(*) AS n FROM events WHERE event_type = 'click' GROUP BY 1) c
FULL JOIN (SELECT CAST(ts AS DATE) AS day, count(*) AS n FROM events WHERE event_type = 'view' GROUP BY 1) v
ON c.day = v.day
"""


# --- aggregates and profiles -----------------------------------------------------------------------

def aggregate_columns(spark, tables_dir):
    """Whole-table sum, mean and non-null count of line-item quantity and price; an all-null sum is 0."""
    return A.aggregate_columns(_t(spark, tables_dir, "lineitem"), ["l_quantity", "l_extendedprice"])


AGGREGATE_COLUMNS_SQL = """
SELECT COALESCE(sum(l_quantity), 0) AS l_quantity_sum, avg(l_quantity) AS l_quantity_mean, count(l_quantity) AS l_quantity_count,
       COALESCE(sum(l_extendedprice), 0) AS l_extendedprice_sum, avg(l_extendedprice) AS l_extendedprice_mean,
       count(l_extendedprice) AS l_extendedprice_count
FROM lineitem
"""


def group_aggregate(spark, tables_dir):
    """Pricing summary per return flag and line status: count, sums, means, median, min, max."""
    return A.group_aggregate(_t(spark, tables_dir, "lineitem"), ["l_returnflag", "l_linestatus"], [
        ("l_quantity", "count"), ("l_quantity", "sum"), ("l_extendedprice", "sum"), ("l_extendedprice", "mean"),
        ("l_discount", "median"), ("l_tax", "min"), ("l_tax", "max"),
    ])


GROUP_AGGREGATE_SQL = """
SELECT l_returnflag, l_linestatus, count(l_quantity) AS l_quantity_count, sum(l_quantity) AS l_quantity_sum,
       sum(l_extendedprice) AS l_extendedprice_sum, avg(l_extendedprice) AS l_extendedprice_mean,
       median(l_discount) AS l_discount_median, min(l_tax) AS l_tax_min, max(l_tax) AS l_tax_max
FROM lineitem GROUP BY l_returnflag, l_linestatus
"""


def group_having(spark, tables_dir):
    """Brands whose mean retail price is above 1500."""
    return A.group_having(_t(spark, tables_dir, "part"), ["p_brand"], [("p_retailprice", "mean"), ("p_partkey", "count")],
                          F.col("p_retailprice_mean") > 1500)


GROUP_HAVING_SQL = """
SELECT p_brand, avg(p_retailprice) AS p_retailprice_mean, count(p_partkey) AS p_partkey_count
FROM part GROUP BY p_brand HAVING avg(p_retailprice) > 1500
"""


def count_distinct(spark, tables_dir):
    """Distinct customers and priorities per order status."""
    return A.count_distinct(_t(spark, tables_dir, "orders"), ["o_custkey", "o_orderpriority"], ["o_orderstatus"])


COUNT_DISTINCT_SQL = """
SELECT o_orderstatus, count(DISTINCT o_custkey) AS o_custkey_distinct, count(DISTINCT o_orderpriority) AS o_orderpriority_distinct
FROM orders GROUP BY o_orderstatus
"""


def distinct_rows(spark, tables_dir):
    """Distinct (return flag, line status) pairs."""
    return A.distinct_rows(_t(spark, tables_dir, "lineitem"), ["l_returnflag", "l_linestatus"])


DISTINCT_ROWS_SQL = "SELECT DISTINCT l_returnflag, l_linestatus FROM lineitem"


def value_counts(spark, tables_dir):
    """Raw gender answers with their frequency and share, nulls included."""
    return A.value_counts(_t(spark, tables_dir, "survey_responses"), "gender", normalize=True)


VALUE_COUNTS_SQL = "SELECT gender, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM survey_responses GROUP BY gender"


def table_counts(spark, tables_dir):
    """One row holding the row counts of orders and parts."""
    return A.table_counts({"orders": _t(spark, tables_dir, "orders"), "part": _t(spark, tables_dir, "part")})


TABLE_COUNTS_SQL = "SELECT (SELECT count(*) FROM orders) AS orders, (SELECT count(*) FROM part) AS part"


def describe_numeric(spark, tables_dir):
    """Count, mean, sample deviation, min, interpolated quartiles, max of quantity per return flag."""
    from dustline.plans.readings import profile
    return profile(_t(spark, tables_dir, "lineitem"), "l_returnflag", "l_quantity")


DESCRIBE_NUMERIC_SQL = """
SELECT l_returnflag, count(l_quantity) AS n, avg(l_quantity) AS mean, stddev_samp(l_quantity) AS std, min(l_quantity) AS min,
       quantile_cont(l_quantity, 0.25) AS q25, quantile_cont(l_quantity, 0.5) AS q50, quantile_cont(l_quantity, 0.75) AS q75,
       max(l_quantity) AS max
FROM lineitem GROUP BY l_returnflag
"""


def describe_categorical(spark, tables_dir):
    """Count, distinct count, most frequent value and its frequency of order status and priority."""
    return A.describe_categorical(_t(spark, tables_dir, "orders"), ["o_orderstatus", "o_orderpriority"])


DESCRIBE_CATEGORICAL_SQL = """
WITH l AS (SELECT 'o_orderstatus' AS "column", o_orderstatus AS value FROM orders
           UNION ALL SELECT 'o_orderpriority', o_orderpriority FROM orders),
f AS (SELECT "column", value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT "column", sum(n) AS count, count(*) AS unique, arg_min(value, (-n, value)) AS top, max(n) AS freq FROM f GROUP BY 1
"""


def null_profile(spark, tables_dir):
    """Type, null count and non-null count of every store-order column."""
    from dustline.plans.survey import null_profile as profile_nulls
    return profile_nulls(_t(spark, tables_dir, "store_orders"))


def correlation_matrix(spark, tables_dir):
    """Pairwise Pearson correlations of line-item quantity, price and discount."""
    return A.correlation_matrix(_t(spark, tables_dir, "lineitem"), ["l_quantity", "l_extendedprice", "l_discount"])


CORRELATION_MATRIX_SQL = """
SELECT 'l_quantity' AS x, 'l_quantity' AS y, corr(l_quantity, l_quantity) AS r FROM lineitem
UNION ALL SELECT 'l_quantity', 'l_extendedprice', corr(l_quantity, l_extendedprice) FROM lineitem
UNION ALL SELECT 'l_quantity', 'l_discount', corr(l_quantity, l_discount) FROM lineitem
UNION ALL SELECT 'l_extendedprice', 'l_extendedprice', corr(l_extendedprice, l_extendedprice) FROM lineitem
UNION ALL SELECT 'l_extendedprice', 'l_discount', corr(l_extendedprice, l_discount) FROM lineitem
UNION ALL SELECT 'l_discount', 'l_discount', corr(l_discount, l_discount) FROM lineitem
"""


def harmonic_mean(spark, tables_dir):
    """Harmonic mean of part price and size per brand (0 when any value is 0)."""
    return A.harmonic_mean(_t(spark, tables_dir, "part"), ["p_retailprice", "p_size"], ["p_brand"])


HARMONIC_MEAN_SQL = """
SELECT p_brand,
  CASE WHEN count(*) FILTER (WHERE p_retailprice = 0) > 0 THEN 0 WHEN count(*) FILTER (WHERE p_retailprice < 0) > 0 THEN NULL
       ELSE count(p_retailprice) / sum(1.0 / p_retailprice) END AS p_retailprice_hmean,
  CASE WHEN count(*) FILTER (WHERE p_size = 0) > 0 THEN 0 WHEN count(*) FILTER (WHERE p_size < 0) > 0 THEN NULL
       ELSE count(p_size) / sum(1.0 / p_size) END AS p_size_hmean
FROM part GROUP BY p_brand
"""


def histogram(spark, tables_dir):
    """Ten equal-width bins of event values over their range, every bin present."""
    from dustline.plans.readings import histogram as hist
    return hist(_t(spark, tables_dir, "events"), "value")


def box_stats(spark, tables_dir):
    """Quartiles, whiskers within 1.5 IQR and outlier counts of event values per event type."""
    from dustline.plans.readings import box_stats as box
    return box(_t(spark, tables_dir, "events"), "event_type", "value")


def kernel_density(spark, tables_dir):
    """Gaussian kernel density of event values on 200 grid points with Scott's bandwidth."""
    from dustline.plans.readings import kernel_density as kde
    return kde(_t(spark, tables_dir, "events"), "value")


# --- pivots and reshaping ----------------------------------------------------------------------------

def pivot_table(spark, tables_dir):
    """Mean order-line sales by region and category, empty cells filled with 0."""
    from dustline.plans.reports import CATEGORIES
    return R.pivot_table(_t(spark, tables_dir, "store_orders"), ["region"], "category", "sales", CATEGORIES, F.avg, 0.0)


PIVOT_TABLE_SQL = """
SELECT region, COALESCE(avg(sales) FILTER (WHERE category = 'Furniture'), 0) AS furniture,
       COALESCE(avg(sales) FILTER (WHERE category = 'Office Supplies'), 0) AS office_supplies,
       COALESCE(avg(sales) FILTER (WHERE category = 'Technology'), 0) AS technology
FROM store_orders GROUP BY region
"""


def crosstab(spark, tables_dir):
    """Orders by status and priority with row and column totals; empty cells 0."""
    levels = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"]
    return R.crosstab(_t(spark, tables_dir, "orders"), "o_orderstatus", "o_orderpriority", levels)


CROSSTAB_SQL = """
SELECT CASE WHEN grouping(o_orderstatus) = 1 THEN 'All' ELSE o_orderstatus END AS o_orderstatus,
  count(*) FILTER (WHERE o_orderpriority = '1-URGENT') AS "1_urgent", count(*) FILTER (WHERE o_orderpriority = '2-HIGH') AS "2_high",
  count(*) FILTER (WHERE o_orderpriority = '3-MEDIUM') AS "3_medium",
  count(*) FILTER (WHERE o_orderpriority = '4-NOT SPECIFIED') AS "4_not_specified",
  count(*) FILTER (WHERE o_orderpriority = '5-LOW') AS "5_low", count(*) AS "all"
FROM orders GROUP BY ROLLUP (o_orderstatus)
"""


def crosstab_values(spark, tables_dir):
    """Largest profit per region and segment with margins; empty cells null."""
    from dustline.plans.reports import tidy_segment
    df = _t(spark, tables_dir, "store_orders").withColumn("segment", tidy_segment())
    return R.crosstab_values(df, "region", "segment", "profit", ["Consumer", "Corporate", "Home Office"], F.max)


CROSSTAB_VALUES_SQL = """
WITH b AS (SELECT region, array_to_string(list_transform(string_split(trim(segment), ' '),
                  lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment, profit FROM store_orders),
g AS (SELECT COALESCE(region, 'All') AS r, CASE WHEN grouping(segment) = 1 THEN 'All' ELSE segment END AS s, max(profit) AS v
      FROM b GROUP BY CUBE (region, segment))
SELECT r AS region, max(v) FILTER (WHERE s = 'Consumer') AS consumer, max(v) FILTER (WHERE s = 'Corporate') AS corporate,
       max(v) FILTER (WHERE s = 'Home Office') AS home_office, max(v) FILTER (WHERE s = 'All') AS "all"
FROM g GROUP BY r
"""


def melt(spark, tables_dir):
    """Line-item quantity and price in long form, one row per line and measure."""
    return R.melt(_t(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice"),
                  ["l_orderkey", "l_linenumber"], ["l_quantity", "l_extendedprice"], "measure", "value")


MELT_SQL = """
SELECT l_orderkey, l_linenumber, 'l_quantity' AS measure, l_quantity AS value FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'l_extendedprice', l_extendedprice FROM lineitem
"""


def stack_panel(spark, tables_dir):
    """Per-region (sales, profit) column pairs of each month back to one row per region and month."""
    from dustline.plans.reports import REGIONS
    df = _t(spark, tables_dir, "store_orders").withColumn("month", F.date_format("order_date", "yyyy-MM"))
    wide = df.groupBy("month").agg(*[
        F.sum(F.when(F.col("region") == r, F.col(m))).alias(f"{m}_{r}") for r in REGIONS for m in ("sales", "profit")
    ])
    return R.stack_panel(wide, ["month"], ["sales", "profit"], REGIONS, entity="region")


STACK_PANEL_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, region, sum(sales) AS sales, sum(profit) AS profit
FROM store_orders GROUP BY 1, 2
UNION ALL
SELECT m.month, r.region, NULL, NULL FROM (SELECT DISTINCT strftime(order_date, '%Y-%m') AS month FROM store_orders) m
CROSS JOIN (SELECT unnest(['Central', 'East', 'South', 'West']) AS region) r
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE strftime(o.order_date, '%Y-%m') = m.month AND o.region = r.region)
"""


# --- windows ------------------------------------------------------------------------------------------

def add_row_id(spark, tables_dir):
    """Gap-free zero-based position of every order in date order."""
    ranked = O.add_row_id(_t(spark, tables_dir, "orders"), [F.col("o_orderdate"), F.col("o_orderkey")], "row_id")
    return ranked.select("row_id", "o_orderkey", "o_orderdate")


ADD_ROW_ID_SQL = "SELECT row_number() OVER (ORDER BY o_orderdate, o_orderkey) - 1 AS row_id, o_orderkey, o_orderdate FROM orders"


def number_within_group(spark, tables_dir):
    """Running order number per customer in date order."""
    df = _t(spark, tables_dir, "orders").select("o_custkey", "o_orderkey", "o_orderdate")
    return W.number_within_group_bucketed(df, ["o_custkey"], [F.col("o_orderdate"), F.col("o_orderkey")], "o_orderdate",
                                          365 * 86400, name="order_number")


NUMBER_WITHIN_GROUP_SQL = """
SELECT o_custkey, o_orderkey, o_orderdate,
  CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS INTEGER) AS order_number
FROM orders
"""


def rank_rows(spark, tables_dir):
    """Rank with gaps of parts by price within each brand."""
    df = _t(spark, tables_dir, "part").select("p_partkey", "p_brand", "p_retailprice")
    return W.rank_rows(df, "p_retailprice", ["p_brand"])


RANK_ROWS_SQL = "SELECT p_partkey, p_brand, p_retailprice, rank() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC) AS rank FROM part"


def dense_rank_rows(spark, tables_dir):
    """Rank without gaps of parts by size within each type."""
    df = _t(spark, tables_dir, "part").select("p_partkey", "p_type", "p_size")
    return W.dense_rank_rows(df, "p_size", ["p_type"])


DENSE_RANK_ROWS_SQL = ("SELECT p_partkey, p_type, p_size, dense_rank() OVER (PARTITION BY p_type ORDER BY p_size DESC) "
                       "AS dense_rank FROM part")


def ntile_segments(spark, tables_dir):
    """Orders cut into four equal-count segments by total price, largest first (global, no one-partition window)."""
    df = _t(spark, tables_dir, "orders").select("o_orderkey", "o_totalprice")
    ranked = O.add_row_id(df, [F.col("o_totalprice").desc(), F.col("o_orderkey")], "_pos", total="_n")
    return ranked.select("o_orderkey", "o_totalprice", O.ntile_of_position(F.col("_pos"), F.col("_n"), 4).alias("segment"))


NTILE_SEGMENTS_SQL = ("SELECT o_orderkey, o_totalprice, CAST(ntile(4) OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) "
                      "AS segment FROM orders")


def running_total(spark, tables_dir):
    """Running total of order value per customer in date order."""
    df = _t(spark, tables_dir, "orders").select("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice")
    # Per (customer, year of order dates) windows with carried totals: a customer with most orders stays parallel.
    return W.running_total_bucketed(df, ["o_totalprice"], [F.col("o_orderdate"), F.col("o_orderkey")], ["o_custkey"],
                                    "o_orderdate", 365 * 86400)


RUNNING_TOTAL_SQL = """
SELECT o_custkey, o_orderkey, o_orderdate, o_totalprice,
  sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  AS o_totalprice_running
FROM orders
"""


def partition_aggregate(spark, tables_dir):
    """Each reading with its station's largest value, ignoring the -999 placeholder."""
    df = _t(spark, tables_dir, "station_reads").select("data_owner", "station_id", "datetime", "pm25_value")
    return W.partition_aggregate(df, ["data_owner", "station_id"], "pm25_value", "max", ignore=-999.0)


PARTITION_AGGREGATE_SQL = """
SELECT data_owner, station_id, datetime, pm25_value,
  max(CASE WHEN pm25_value <> -999 THEN pm25_value END) OVER (PARTITION BY data_owner, station_id) AS pm25_value_max
FROM station_reads
"""


def scale_to_max(spark, tables_dir):
    """Event values as a percentage of the largest value."""
    df = _t(spark, tables_dir, "events").select("event_id", "value")
    return W.scale_to_max(df, "value")


SCALE_TO_MAX_SQL = "SELECT event_id, value, value / (SELECT max(value) FROM events) * 100 AS value_scaled FROM events"


def _monthly_revenue(spark, tables_dir):
    """Monthly revenue per order priority (months with orders only)."""
    o = _t(spark, tables_dir, "orders").where("o_orderdate IS NOT NULL")
    return o.groupBy("o_orderpriority", F.trunc(F.to_date("o_orderdate"), "month").alias("month")).agg(
        F.sum("o_totalprice").alias("revenue"))


def lag_difference(spark, tables_dir):
    """Monthly revenue per order priority with its value and difference twelve months earlier."""
    return W.lag_difference(_monthly_revenue(spark, tables_dir), "revenue", 12, [F.col("month")], ["o_orderpriority"])


_DUCK_MONTHLY = ("WITH m AS (SELECT o_orderpriority, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, "
                 "sum(o_totalprice) AS revenue FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1, 2)")

LAG_DIFFERENCE_SQL = _DUCK_MONTHLY + """
SELECT o_orderpriority, month, revenue, lag(revenue, 12) OVER w AS revenue_lag12, revenue - lag(revenue, 12) OVER w AS revenue_diff12
FROM m WINDOW w AS (PARTITION BY o_orderpriority ORDER BY month)
"""


def percent_change(spark, tables_dir):
    """Month-over-month percent change of revenue per order priority."""
    return W.percent_change(_monthly_revenue(spark, tables_dir), ["revenue"], [F.col("month")], ["o_orderpriority"])


PERCENT_CHANGE_SQL = _DUCK_MONTHLY + """
SELECT o_orderpriority, month, revenue,
  CASE WHEN lag(revenue) OVER w <> 0 THEN revenue / lag(revenue) OVER w END - 1 AS revenue_pct_change
FROM m WINDOW w AS (PARTITION BY o_orderpriority ORDER BY month)
"""


def change_from_first(spark, tables_dir):
    """Revenue change from each priority's first month, absolute and relative."""
    return W.change_from_first(_monthly_revenue(spark, tables_dir), "revenue", [F.col("month")], ["o_orderpriority"])


CHANGE_FROM_FIRST_SQL = _DUCK_MONTHLY + """
SELECT o_orderpriority, month, revenue, revenue - f AS revenue_from_first, CASE WHEN f <> 0 THEN revenue / f END - 1 AS revenue_rel_first
FROM (SELECT *, first_value(revenue IGNORE NULLS) OVER (PARTITION BY o_orderpriority ORDER BY month
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f FROM m)
"""


def forward_fill(spark, tables_dir):
    """Telemetry with missing temperatures filled from the device's last earlier sample."""
    df = _t(spark, tables_dir, "device_telemetry").select("device_id", "seq", "sent_at", "received_at", "temperature_c")
    # One device may send most samples, so the fill runs per (device, hour) with carried-in values.
    return W.forward_fill_bucketed(df, ["temperature_c"], [F.col("sent_at"), F.col("seq"), F.col("received_at")],
                                   ["device_id"], "sent_at", 3600)


FORWARD_FILL_SQL = """
SELECT device_id, seq, sent_at, received_at,
  last_value(temperature_c IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY sent_at, seq, received_at
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_c
FROM device_telemetry
"""


# --- ordering, limits, sampling and set operations -------------------------------------------------

def sort_rows(spark, tables_dir):
    """Store-order lines sorted by region ascending and sales descending, nulls last, with positions."""
    df = _t(spark, tables_dir, "store_orders").select("row_id", "region", "sales")
    return O.sort_rows(df, ["region", "sales", "row_id"], [True, False, True])


SORT_ROWS_SQL = ("SELECT row_number() OVER (ORDER BY region ASC NULLS LAST, sales DESC NULLS LAST, row_id ASC NULLS LAST) - 1 "
                 "AS position, row_id, region, sales FROM store_orders")


def head_tail(spark, tables_dir):
    """First five and last five dated orders by date."""
    df = _t(spark, tables_dir, "orders").select("o_orderkey", "o_orderdate").where("o_orderdate IS NOT NULL")
    return O.head_tail(df, [F.col("o_orderdate"), F.col("o_orderkey")], head=5, tail=5)


HEAD_TAIL_SQL = """
(SELECT o_orderkey, o_orderdate FROM orders WHERE o_orderdate IS NOT NULL ORDER BY o_orderdate, o_orderkey LIMIT 5)
UNION ALL (SELECT o_orderkey, o_orderdate FROM orders WHERE o_orderdate IS NOT NULL
           ORDER BY o_orderdate DESC, o_orderkey DESC LIMIT 5)
"""


def top_k(spark, tables_dir):
    """Ten line items with the largest extended price."""
    df = _t(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_extendedprice")
    return O.top_k(df, 10, [F.col("l_extendedprice").desc(), F.col("l_orderkey"), F.col("l_partkey"), F.col("l_linenumber")])


TOP_K_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_extendedprice,
  CAST(row_number() OVER (ORDER BY l_extendedprice DESC, l_orderkey, l_partkey, l_linenumber) AS INTEGER) AS position
FROM lineitem ORDER BY l_extendedprice DESC, l_orderkey, l_partkey, l_linenumber LIMIT 10
"""


def top_k_per_group(spark, tables_dir):
    """Three largest orders per customer."""
    df = _t(spark, tables_dir, "orders").select("o_custkey", "o_orderkey", "o_totalprice")
    return O.top_k_per_group(df, ["o_custkey"], 3, [F.col("o_totalprice").desc(), F.col("o_orderkey")])


TOP_K_PER_GROUP_SQL = """
SELECT * FROM (SELECT o_custkey, o_orderkey, o_totalprice,
  CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS rank FROM orders)
WHERE rank <= 3
"""


def top_with_ties(spark, tables_dir):
    """Parts ranked in the top two sizes of their brand, ties kept."""
    df = _t(spark, tables_dir, "part").select("p_partkey", "p_brand", "p_size")
    return O.top_with_ties(df, 2, "p_size", ["p_brand"])


TOP_WITH_TIES_SQL = """
SELECT * FROM (SELECT p_partkey, p_brand, p_size, rank() OVER (PARTITION BY p_brand ORDER BY p_size DESC) AS rank FROM part)
WHERE rank <= 2
"""


def dedupe_keep_first(spark, tables_dir):
    """Each customer's first order (earliest date, then smallest key) as a whole row."""
    return O.dedupe_keep_first(_t(spark, tables_dir, "orders"), ["o_custkey"], ["o_orderdate", "o_orderkey"])


DEDUPE_KEEP_FIRST_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey NULLS LAST) AS rn FROM orders)
WHERE rn = 1
"""


def first_non_null_per_group(spark, tables_dir):
    """Per customer, the first non-null ship date and sales of their lines in order-date order, column by column."""
    df = _t(spark, tables_dir, "store_orders").select("customer_id", "order_date", "row_id", "ship_date", "sales")
    out = O.first_non_null_per_group(df, ["customer_id"], ["order_date", "row_id"])
    return out.select("customer_id", "ship_date", "sales")


FIRST_NON_NULL_PER_GROUP_SQL = """
SELECT customer_id, arg_min(ship_date, (order_date, row_id)) FILTER (WHERE ship_date IS NOT NULL) AS ship_date,
       arg_min(sales, (order_date, row_id)) FILTER (WHERE sales IS NOT NULL) AS sales
FROM store_orders GROUP BY customer_id
"""


def sample_rows(spark, tables_dir):
    """Exact-size seeded sample of 500 orders."""
    return O.sample_rows(_t(spark, tables_dir, "orders"), 500, seed=11)


def shuffle_rows(spark, tables_dir):
    """Seeded random permutation of orders with new positions."""
    return O.shuffle_rows(_t(spark, tables_dir, "orders").select("o_orderkey", "o_custkey"), ["o_orderkey"], seed=5)


def split_by_fraction(spark, tables_dir):
    """Orders in time order: the first 70 percent train, the rest test."""
    df = _t(spark, tables_dir, "orders").select("o_orderkey", "o_orderdate")
    return O.split_by_fraction(df, 0.7, [F.col("o_orderdate"), F.col("o_orderkey")])


SPLIT_BY_FRACTION_SQL = """
SELECT o_orderkey, o_orderdate, CASE WHEN row_number() OVER (ORDER BY o_orderdate, o_orderkey) <= round_even(0.7 * count(*) OVER (), 0)
  THEN 'train' ELSE 'test' END AS split FROM orders
"""


def assign_random_label(spark, tables_dir):
    """A seeded, uniformly chosen label per customer."""
    df = _t(spark, tables_dir, "customer").select("c_custkey")
    return O.assign_random_label(df, ["c_custkey"], ["A", "B", "C"], seed=3)


def union_all(spark, tables_dir):
    """Customer and supplier names stacked by column name with their origin."""
    c = _t(spark, tables_dir, "customer").select(F.col("c_name").alias("name"), F.col("c_nationkey").alias("nationkey"))
    s = _t(spark, tables_dir, "supplier").select(F.col("s_name").alias("name"), F.col("s_nationkey").alias("nationkey"),
                                                 F.col("s_acctbal").alias("balance"))
    return O.union_all([c, s], tag="origin", names=["customer", "supplier"])


UNION_ALL_SQL = """
SELECT c_name AS name, c_nationkey AS nationkey, 'customer' AS origin, NULL::DOUBLE AS balance FROM customer
UNION ALL SELECT s_name, s_nationkey, 'supplier', s_acctbal FROM supplier
"""


# --- missing values, encoding and binning -----------------------------------------------------------

def sentinels_to_null(spark, tables_dir):
    """Survey text answers equal to '-' or 'NaN' become null."""
    df = _t(spark, tables_dir, "survey_responses").select("response_id", "dob", "salary")
    return C.sentinels_to_null(df, ["-", "NaN"], ["dob", "salary"])


SENTINELS_TO_NULL_SQL = """
SELECT response_id, CASE WHEN dob IN ('-', 'NaN') THEN NULL ELSE dob END AS dob,
       CASE WHEN salary IN ('-', 'NaN') THEN NULL ELSE salary END AS salary FROM survey_responses
"""


def drop_null_rows(spark, tables_dir):
    """Survey rows with at least 14 of their 16 answers present."""
    return C.drop_null_rows(_t(spark, tables_dir, "survey_responses"), min_present=14)


def drop_null_columns(spark, tables_dir):
    """Questionnaire columns that hold no null."""
    return C.drop_null_columns(_t(spark, tables_dir, "survey_responses"))


def fill_constants(spark, tables_dir):
    """Store-order gaps filled with a date, number or text constant."""
    df = _t(spark, tables_dir, "store_orders").select("row_id", "ship_date", "sales", "segment")
    return C.fill_constants(df, {"ship_date": "1900-01-01", "sales": 0.0, "segment": "unknown"})


FILL_CONSTANTS_SQL = """
SELECT row_id, COALESCE(ship_date, DATE '1900-01-01') AS ship_date, COALESCE(sales, 0.0) AS sales,
       COALESCE(segment, 'unknown') AS segment FROM store_orders
"""


def impute(spark, tables_dir):
    """Telemetry gaps filled: temperature by its median, humidity by its mean, switch state by its mode."""
    df = _t(spark, tables_dir, "device_telemetry").select("device_id", "seq", "temperature_c", "humidity_pct", "switch_state")
    df = df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ["temperature_c", "humidity_pct"]})
    return C.impute(df, {"temperature_c": "median", "humidity_pct": "mean", "switch_state": "mode"})


IMPUTE_SQL = """
WITH b AS (SELECT device_id, seq, CASE WHEN lower(CAST(temperature_c AS VARCHAR)) <> 'nan' THEN temperature_c END AS temperature_c,
                  CASE WHEN lower(CAST(humidity_pct AS VARCHAR)) <> 'nan' THEN humidity_pct END AS humidity_pct, switch_state
           FROM device_telemetry)
SELECT device_id, seq, COALESCE(temperature_c, (SELECT quantile_cont(temperature_c, 0.5) FROM b)) AS temperature_c,
       COALESCE(humidity_pct, (SELECT avg(humidity_pct) FROM b)) AS humidity_pct,
       COALESCE(switch_state, (SELECT switch_state FROM b WHERE switch_state IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))
         AS switch_state
FROM b
"""


def recode(spark, tables_dir):
    """Likert answers to scores 1..5; unmapped and null give null."""
    from dustline.plans.survey import LIKERT_LEVELS
    df = _t(spark, tables_dir, "survey_responses").select("response_id", "q1", "q2", "q3")
    return C.recode(df, ["q1", "q2", "q3"], {lvl: i for i, lvl in enumerate(LIKERT_LEVELS, 1)}, "_n")


RECODE_SQL = """
SELECT response_id, q1, q2, q3,
  CASE q1 WHEN 'Strongly disagree' THEN 1 WHEN 'Disagree' THEN 2 WHEN 'Neutral' THEN 3 WHEN 'Agree' THEN 4 WHEN 'Strongly agree' THEN 5 END AS q1_n,
  CASE q2 WHEN 'Strongly disagree' THEN 1 WHEN 'Disagree' THEN 2 WHEN 'Neutral' THEN 3 WHEN 'Agree' THEN 4 WHEN 'Strongly agree' THEN 5 END AS q2_n,
  CASE q3 WHEN 'Strongly disagree' THEN 1 WHEN 'Disagree' THEN 2 WHEN 'Neutral' THEN 3 WHEN 'Agree' THEN 4 WHEN 'Strongly agree' THEN 5 END AS q3_n
FROM survey_responses
"""


def category_codes(spark, tables_dir):
    """Zero-based codes of part types in sorted order."""
    return C.category_codes(_t(spark, tables_dir, "part").select("p_partkey", "p_type"), "p_type")


CATEGORY_CODES_SQL = """
SELECT p.p_partkey, p.p_type, COALESCE(c.code, -1) AS p_type_code FROM part p LEFT JOIN
  (SELECT p_type, CAST(row_number() OVER (ORDER BY p_type) - 1 AS INTEGER) AS code
   FROM (SELECT DISTINCT p_type FROM part WHERE p_type IS NOT NULL)) c USING (p_type)
"""


def ordered_category(spark, tables_dir):
    """Order priority as an ordered category with codes in a given level order."""
    levels = ["5-LOW", "4-NOT SPECIFIED", "3-MEDIUM", "2-HIGH", "1-URGENT"]
    return C.ordered_category(_t(spark, tables_dir, "orders").select("o_orderkey", "o_orderpriority"), "o_orderpriority", levels)


ORDERED_CATEGORY_SQL = """
SELECT o_orderkey, CASE WHEN c >= 0 THEN o_orderpriority END AS o_orderpriority, c AS o_orderpriority_code FROM (
  SELECT o_orderkey, o_orderpriority,
    CAST(COALESCE(list_position(['5-LOW', '4-NOT SPECIFIED', '3-MEDIUM', '2-HIGH', '1-URGENT'], o_orderpriority), 0) - 1 AS INTEGER) AS c
  FROM orders)
"""


def one_hot(spark, tables_dir):
    """One 0/1 column per customer market segment."""
    levels = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]
    return C.one_hot(_t(spark, tables_dir, "customer").select("c_custkey", "c_mktsegment"), "c_mktsegment", levels, "seg")


ONE_HOT_SQL = """
SELECT c_custkey, c_mktsegment,
  CAST(COALESCE(c_mktsegment = 'AUTOMOBILE', false) AS INTEGER) AS seg_automobile, CAST(COALESCE(c_mktsegment = 'BUILDING', false) AS INTEGER) AS seg_building,
  CAST(COALESCE(c_mktsegment = 'FURNITURE', false) AS INTEGER) AS seg_furniture, CAST(COALESCE(c_mktsegment = 'HOUSEHOLD', false) AS INTEGER) AS seg_household,
  CAST(COALESCE(c_mktsegment = 'MACHINERY', false) AS INTEGER) AS seg_machinery
FROM customer
"""


def multi_hot(spark, tables_dir):
    """One 0/1 column per known skill from the semicolon-separated answers."""
    from dustline.plans.survey import SKILLS
    df = _t(spark, tables_dir, "survey_responses").select("response_id", "skills")
    return C.multi_hot(df, ["skills"], ";", SKILLS, "skill")


def bin_by_edges(spark, tables_dir):
    """Orders in right-closed price bands with an open top band."""
    df = _t(spark, tables_dir, "orders").select("o_orderkey", "o_totalprice")
    return df.withColumn("price_band", C.bin_by_edges(F.col("o_totalprice"), [0, 50000, 150000, float("inf")],
                                                      ["small", "medium", "large"]))


BIN_BY_EDGES_SQL = """
SELECT o_orderkey, o_totalprice, CASE WHEN o_totalprice IS NULL OR o_totalprice <= 0 THEN NULL WHEN o_totalprice <= 50000 THEN 'small'
  WHEN o_totalprice <= 150000 THEN 'medium' ELSE 'large' END AS price_band FROM orders
"""


def bin_equal_width(spark, tables_dir):
    """Event values in five equal-width bins over their range."""
    return C.bin_equal_width(_t(spark, tables_dir, "events").select("event_id", "value"), "value", bins=5)


BIN_EQUAL_WIDTH_SQL = """
WITH s AS (SELECT min(value) AS lo, max(value) AS hi FROM events)
SELECT event_id, value, CAST(CASE WHEN value IS NULL THEN NULL WHEN s.hi = s.lo OR value = s.lo THEN 1
  ELSE least(ceil((value - s.lo) / ((s.hi - s.lo) / 5)), 5) END AS INTEGER) AS value_bin FROM events, s
"""


def bin_by_quantile(spark, tables_dir):
    """Event values in quartile bins at interpolated quantile edges."""
    return C.bin_by_quantile(_t(spark, tables_dir, "events").select("event_id", "value"), "value", 4)


BIN_BY_QUANTILE_SQL = """
WITH q AS (SELECT quantile_cont(value, 0.25) AS a, quantile_cont(value, 0.5) AS b, quantile_cont(value, 0.75) AS c FROM events)
SELECT event_id, value, CASE WHEN value IS NULL THEN NULL WHEN value <= a THEN '1' WHEN value <= b THEN '2' WHEN value <= c THEN '3'
  ELSE '4' END AS value_quantile FROM events, q
"""


# --- column functions ------------------------------------------------------------------------------

def change_case(spark, tables_dir):
    """Part names in lower, upper, title and first-letter case."""
    df = _t(spark, tables_dir, "part").select("p_partkey", "p_name")
    return df.select("p_partkey", *[S.change_case("p_name", m).alias(f"name_{m}") for m in ("lower", "upper", "title", "capitalize")])


CHANGE_CASE_SQL = """
SELECT p_partkey, lower(p_name) AS name_lower, upper(p_name) AS name_upper,
  array_to_string(list_transform(string_split(p_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name_title,
  upper(p_name[1]) || lower(p_name[2:]) AS name_capitalize
FROM part
"""


def slice_text(spark, tables_dir):
    """First character, prefix and suffix of part brands."""
    df = _t(spark, tables_dir, "part").select("p_partkey", "p_brand")
    return df.select("p_partkey", S.slice_text("p_brand", 0, 1).alias("first"), S.slice_text("p_brand", 0, 5).alias("prefix"),
                     S.slice_text("p_brand", -2).alias("suffix"))


SLICE_TEXT_SQL = "SELECT p_partkey, p_brand[1:1] AS first, p_brand[1:5] AS prefix, right(p_brand, 2) AS suffix FROM part"


def format_row(spark, tables_dir):
    """Customer labels formatted from name, segment and balance."""
    df = _t(spark, tables_dir, "customer")
    return df.select("c_custkey", S.format_row("%s (%s) %.1f", "c_name", "c_mktsegment", "c_acctbal").alias("label"))


# Spark formats with Java's formatter, which rounds half up on the shortest decimal form of a double.
FORMAT_ROW_SQL = ("SELECT c_custkey, printf('%s (%s) %s', c_name, c_mktsegment, "
                  "CAST(round(CAST(c_acctbal AS DECIMAL(18,2)), 1) AS VARCHAR)) AS label FROM customer")


def text_features(spark, tables_dir):
    """Length, hash-mark count and keyword flag of document texts."""
    return S.text_features(_t(spark, tables_dir, "documents").select("doc_id", "text"), "text", "#", "data")


TEXT_FEATURES_SQL = """
SELECT doc_id, text, length(text) AS text_length, length(text) - length(replace(text, '#', '')) AS text_hash_count,
       contains(lower(text), 'data') AS text_has_data FROM documents
"""


def strip_pattern(spark, tables_dir):
    """DPM station names without their two-letter, two-digit code prefix."""
    from dustline.plans.feeds import DPM_NAME_CODE, discover_dpm
    dpm = discover_dpm(_t(spark, tables_dir, "feed_snapshots"))
    return dpm.select("station_fullname", S.strip_pattern("station_fullname", DPM_NAME_CODE).alias("station_name"))


def extract_groups(spark, tables_dir):
    """Host and page kind from stored page URLs; a URL that does not match gives nulls."""
    df = _t(spark, tables_dir, "web_pages").select("page_id", "url")
    return S.extract_groups(df, "url", r"^https?://([^/]+)/([a-z]+)", ["host", "kind"])


EXTRACT_GROUPS_SQL = """
SELECT page_id, url, CASE WHEN regexp_matches(url, '^https?://([^/]+)/([a-z]+)') THEN regexp_extract(url, '^https?://([^/]+)/([a-z]+)', 1) END AS host,
  CASE WHEN regexp_matches(url, '^https?://([^/]+)/([a-z]+)') THEN regexp_extract(url, '^https?://([^/]+)/([a-z]+)', 2) END AS kind
FROM web_pages
"""


def split_to_columns(spark, tables_dir):
    """Object names of snapshots split into their path parts."""
    df = _t(spark, tables_dir, "feed_snapshots").select("snapshot_id", "object_name")
    return S.split_to_columns(df, "object_name", "/", ["zone", "topic", "provider", "day"], "string")


def text_to_number(spark, tables_dir):
    """Salary text with separators, currency signs and suffixes as numbers."""
    from dustline.plans.survey import survey_salary_number
    return survey_salary_number(spark, tables_dir)


def money_to_number(spark, tables_dir):
    """Money text with a currency mark and K or M suffix as numbers."""
    df = _t(spark, tables_dir, "survey_responses").select("response_id", "salary")
    return df.withColumn("amount", S.money_to_number(F.regexp_replace("salary", ",", "")))


def text_to_timestamp(spark, tables_dir):
    """Submission times from ISO or weekday-month text."""
    from dustline.functions.text import parse_timestamp_text
    df = _t(spark, tables_dir, "survey_responses").select("response_id", "submitted_at")
    return df.withColumn("submitted", parse_timestamp_text(F.col("submitted_at")))


def timestamp_from_parts(spark, tables_dir):
    """PCD reading time from its date and time text; null if either is missing."""
    from dustline.plans.feeds import discover_pcd
    pcd = discover_pcd(_t(spark, tables_dir, "feed_snapshots")).select("station_id", "date", "time")
    return pcd.withColumn("datetime", F.concat("date", F.lit(" "), "time").try_cast("timestamp_ntz"))


def calendar_parts(spark, tables_dir):
    """Year, month, day, hour, Monday-zero weekday and names of event times."""
    return S.calendar_parts(_t(spark, tables_dir, "events").select("event_id", "ts"), "ts")


CALENDAR_PARTS_SQL = """
SELECT event_id, ts, year(ts) AS ts_year, month(ts) AS ts_month, day(ts) AS ts_day, hour(ts) AS ts_hour, isodow(ts) - 1 AS ts_weekday,
  dayname(ts) AS ts_day_name, monthname(ts) AS ts_month_name, CAST(isodow(ts) - 1 AS VARCHAR) || '_' || strftime(ts, '%a') AS ts_weekday_label
FROM events
"""


def period_keys(spark, tables_dir):
    """Hour and day floors and month and date keys of event times."""
    return S.period_keys(_t(spark, tables_dir, "events").select("event_id", "ts"), "ts")


PERIOD_KEYS_SQL = """
SELECT event_id, ts, date_trunc('hour', ts) AS ts_hour, CAST(ts AS DATE) AS ts_day, strftime(ts, '%Y%m') AS ts_yyyymm,
  strftime(ts, '%Y-%m') AS ts_month, strftime(ts, '%Y-%m-%d') AS ts_date FROM events
"""


def shift_time(spark, tables_dir):
    """Order dates shifted by days and hours."""
    df = _t(spark, tables_dir, "orders").select("o_orderkey", "o_orderdate")
    return df.select("o_orderkey", "o_orderdate", S.shift_time("o_orderdate", 3, "days").alias("goal"),
                     S.shift_time("o_orderdate", -7, "hours").alias("utc"))


SHIFT_TIME_SQL = ("SELECT o_orderkey, o_orderdate, o_orderdate + INTERVAL 3 DAY AS goal, o_orderdate - INTERVAL 7 HOUR AS utc "
                  "FROM orders")


def elapsed(spark, tables_dir):
    """Days, whole hours and a days-plus-seconds split between reading and ingest times."""
    df = _t(spark, tables_dir, "station_reads").select("station_id", "datetime", "ingest_datetime")
    return S.elapsed(df, "datetime", "ingest_datetime")


ELAPSED_SQL = """
SELECT station_id, datetime, ingest_datetime, date_diff('day', CAST(datetime AS DATE), CAST(ingest_datetime AS DATE)) AS elapsed_days,
  CAST(floor(us / 3600000000) AS BIGINT) AS elapsed_hours, CAST(floor(us / 86400000000) AS BIGINT) AS elapsed_whole_days,
  CAST(floor((us - floor(us / 86400000000) * 86400000000) / 1000000) AS BIGINT) AS elapsed_rest_seconds
FROM (SELECT *, epoch_us(ingest_datetime) - epoch_us(datetime) AS us FROM station_reads)
"""


def age_in_years(spark, tables_dir):
    """Respondent age in calendar years from the birth date."""
    from dustline.functions.text import parse_date_text
    df = _t(spark, tables_dir, "survey_responses").select("response_id", parse_date_text(F.col("dob")).alias("birth_date"))
    return df.withColumn("age", S.age_in_years("birth_date", "2026-01-01"))


def convert_zone(spark, tables_dir):
    """NT reading instants as Bangkok wall-clock time, and that wall-clock time back in UTC."""
    from dustline.plans.feeds import discover_nt
    nt = discover_nt(_t(spark, tables_dir, "feed_snapshots"), _t(spark, tables_dir, "nt_devices")).select("device", "timestamp")
    local = to_bangkok_wall_clock(F.col("timestamp"))
    return nt.select("device", local.alias("bangkok_time"), (local - F.expr("INTERVAL 7 HOURS")).alias("utc_time"))


def round_number(spark, tables_dir):
    """Line-item prices rounded half up, half to even and truncated."""
    df = _t(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice")
    return df.select("l_orderkey", "l_linenumber", S.round_number("l_extendedprice", 0, "half_up").alias("half_up"),
                     S.round_number("l_extendedprice", 0, "half_even").alias("half_even"),
                     S.round_number("l_extendedprice", 0, "truncate").alias("truncated"))


def power_transform(spark, tables_dir):
    """Log, square root, cube root and square root of log of monthly passengers."""
    from dustline.plans.timeseries import passenger_power_transforms
    return passenger_power_transforms(spark, tables_dir)


def split_list(spark, tables_dir):
    """Skill lists as arrays with their first, last and re-joined items."""
    df = _t(spark, tables_dir, "survey_responses").select("response_id", "skills")
    items = S.split_list("skills", ";")
    return df.select("response_id", items.alias("items"), F.get(items, 0).alias("first"),
                     F.try_element_at(items, F.lit(-1)).alias("last"), F.array_join(items, ", ").alias("joined"))


def explode_to_bridge(spark, tables_dir):
    """One (respondent, beverage) row per chosen beverage; none keeps one null row."""
    return S.explode_to_bridge(_t(spark, tables_dir, "survey_responses"), "response_id", "beverages", ",", "beverage")


EXPLODE_TO_BRIDGE_SQL = """
WITH b AS (SELECT response_id, list_filter(list_transform(string_split(beverages, ','), lambda x: trim(x)), lambda x: x <> '') AS items
           FROM survey_responses)
SELECT response_id, unnest(items) AS beverage FROM b WHERE len(items) > 0
UNION ALL SELECT response_id, NULL FROM b WHERE items IS NULL OR len(items) = 0
"""


def tidy_collections(spark, tables_dir):
    """Each student's courses de-duplicated and sorted, and their grades as a course -> best score map."""
    from dustline.plans.documents import doc, parsed
    courses = F.try_variant_get(doc(), "$.courses", "array<string>")
    grades = F.try_variant_get(doc(), "$.grades", "array<struct<course:string,score:double>>")
    best = F.aggregate(grades, F.create_map().cast("map<string,double>"),
                       lambda acc, g: F.map_zip_with(acc, F.create_map(g["course"], g["score"]),
                                                     lambda k, a, b: F.greatest(a, b)))
    return parsed(_t(spark, tables_dir, "student_docs")).select("doc_id", S.tidy_collections(courses).alias("courses"),
                                                        best.alias("best_scores"))


def dict_text_to_map(spark, tables_dir):
    """Event properties text as a map: one key read out, and the number of keys."""
    df = _t(spark, tables_dir, "events").select("event_id", "props")
    m = S.dict_text_to_map("props", "bigint")
    return df.select("event_id", F.try_element_at(m, F.lit("k")).alias("k"), F.size(m).alias("n_keys"))


DICT_TEXT_TO_MAP_SQL = ("SELECT event_id, CAST(json_extract(props, '$.k') AS BIGINT) AS k, "
                        "CAST(len(json_keys(props)) AS INTEGER) AS n_keys FROM events")


# --- user functions over Arrow batches -----------------------------------------------------------------

def _title(s: pd.Series) -> pd.Series:
    return s.str.title()


def _net_price(rows: pd.DataFrame) -> pd.Series:
    return rows["l_extendedprice"] * (1 - rows["l_discount"]) * (1 + rows["l_tax"])


def _iqr(s: pd.Series) -> float:
    known = s.dropna().to_numpy()
    return float(np.subtract(*np.quantile(known, [0.75, 0.25]))) if len(known) else float("nan")


ZSCORE_SCHEMA = StructType([StructField("o_custkey", LongType()), StructField("o_orderkey", LongType()),
                            StructField("zscore", DoubleType())])


def _zscores(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf["o_totalprice"]
    sd = x.std(ddof=1)
    z = (x - x.mean()) / sd if sd and sd == sd else x * float("nan")
    return pd.DataFrame({"o_custkey": pdf["o_custkey"], "o_orderkey": pdf["o_orderkey"], "zscore": z})


def map_values(spark, tables_dir):
    """Part names title-cased by a vectorised user function."""
    return U.map_values(_t(spark, tables_dir, "part").select("p_partkey", "p_name"), ["p_name"], _title, "string", "_title")


def map_rows(spark, tables_dir):
    """Net line price computed by a vectorised user function of whole rows."""
    df = _t(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_tax")
    return U.map_rows(df, ["l_extendedprice", "l_discount", "l_tax"], _net_price, "double", "net_price")


MAP_ROWS_SQL = ("SELECT l_orderkey, l_linenumber, l_extendedprice, l_discount, l_tax, "
                "l_extendedprice * (1 - l_discount) * (1 + l_tax) AS net_price FROM lineitem")


def reduce_groups(spark, tables_dir):
    """Interquartile range of order value per customer by a grouped user reducer (many groups, each small)."""
    return U.reduce_groups(_t(spark, tables_dir, "orders"), ["o_custkey"], ["o_totalprice"], _iqr)


def apply_groups(spark, tables_dir):
    """Order value z-scores per customer by a grouped pandas function."""
    df = _t(spark, tables_dir, "orders").select("o_custkey", "o_orderkey", "o_totalprice")
    return U.apply_groups(df, ["o_custkey"], _zscores, ZSCORE_SCHEMA)



# --- snowflake reports ----------------------------------------------------------------------------------

def report_customers_in_area(spark, tables_dir, region: str = "ASIA"):
    """Customers of one region reached through nation and region lookups (small dimensions, broadcast when measured small)."""
    c, n, r = _t(spark, tables_dir, "customer"), _t(spark, tables_dir, "nation"), _t(spark, tables_dir, "region")
    out = c.join(n, c["c_nationkey"] == n["n_nationkey"]).join(r, n["n_regionkey"] == r["r_regionkey"])
    return out.where(F.col("r_name") == region).select("c_custkey", "c_name", "n_name", "r_name")


REPORT_CUSTOMERS_IN_AREA_SQL = """
SELECT c_custkey, c_name, n_name, r_name FROM customer JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey WHERE r_name = 'ASIA'
"""


def report_catalog_filter(spark, tables_dir, part_type: str = "PROMO", max_size: int = 10):
    """Parts of one type and small size, with the suppliers that sold them, through the line-item bridge."""
    p, l, s = _t(spark, tables_dir, "part"), _t(spark, tables_dir, "lineitem"), _t(spark, tables_dir, "supplier")
    parts = p.where(F.col("p_type").startswith(part_type) & (F.col("p_size") <= max_size))
    bridge = l.select("l_partkey", "l_suppkey").distinct()
    out = parts.join(bridge, parts["p_partkey"] == bridge["l_partkey"]).join(s, F.col("l_suppkey") == s["s_suppkey"])
    return out.select("p_partkey", "p_name", "p_type", "p_size", "s_suppkey", "s_name")


REPORT_CATALOG_FILTER_SQL = """
SELECT DISTINCT p_partkey, p_name, p_type, p_size, s_suppkey, s_name
FROM part JOIN (SELECT DISTINCT l_partkey, l_suppkey FROM lineitem) b ON p_partkey = l_partkey
JOIN supplier ON l_suppkey = s_suppkey WHERE starts_with(p_type, 'PROMO') AND p_size <= 10
"""


def report_lowest_earners(spark, tables_dir, k: int = 10):
    """The k suppliers with the least revenue when each is credited with the full revenue of every part it supplied.

    Revenue is aggregated per part before the many-to-many join to the (part, supplier) bridge.
    """
    l = _t(spark, tables_dir, "lineitem")
    net = A.money(F.col("l_extendedprice")) * (1 - A.money(F.col("l_discount")))
    per_part = l.groupBy("l_partkey").agg(F.sum(net).alias("revenue"))
    bridge = l.select("l_partkey", "l_suppkey").distinct()
    credited = bridge.join(per_part, "l_partkey").groupBy("l_suppkey").agg(
        F.round(F.sum("revenue"), 2).cast("decimal(18,2)").alias("revenue"))
    named = credited.join(_t(spark, tables_dir, "supplier"), F.col("l_suppkey") == F.col("s_suppkey"))
    return O.top_k(named.select("s_suppkey", "s_name", "revenue"), k, [F.col("revenue").asc(), F.col("s_suppkey")])


REPORT_LOWEST_EARNERS_SQL = """
WITH pp AS (SELECT l_partkey, sum(CAST(l_extendedprice AS DECIMAL(18,4)) * (1 - CAST(l_discount AS DECIMAL(18,4)))) AS revenue
            FROM lineitem GROUP BY 1),
b AS (SELECT DISTINCT l_partkey, l_suppkey FROM lineitem),
c AS (SELECT l_suppkey, round(sum(revenue), 2)::DECIMAL(18,2) AS revenue FROM b JOIN pp USING (l_partkey) GROUP BY 1)
SELECT s_suppkey, s_name, revenue, CAST(row_number() OVER (ORDER BY revenue, s_suppkey) AS INTEGER) AS position
FROM c JOIN supplier ON l_suppkey = s_suppkey ORDER BY revenue, s_suppkey LIMIT 10
"""
