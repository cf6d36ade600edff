"""Checks on the warehouse and its feeds: broken rules with the rows that break them, and hourly deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.functions.pollution import pm25_band_sql
from dustline.functions.timeutil import trunc_hour
from dustline.session import new_run_dir
from dustline.sources.tables import read_table

STATION_RULES = ("one_current", "no_overlap")
FACT_RULES = ("has_version", "known_version", "own_version", "right_band", "no_repeat")
#: Where each provider's documents hold their records; null for documents that are keyed by device.
RECORDS_IN = {"PCD": "stations", "CCDC": "features", "DPM": "items", "NT": None}


def _rules(*tests: tuple[str, str]):
    """The names of the rules whose test fails; a test that is null does not."""
    return F.expr("filter(array(" + ", ".join(f"IF({fails}, '{rule}', NULL)" for rule, fails in tests)
                  + "), rule -> rule IS NOT NULL)")


def broken_stations(stations: DataFrame) -> DataFrame:
    """Station versions that break a rule, with ``broken``, the names of these rules.

    A sweep over a key's versions in order of their start finds overlaps: a version
    shares a day with an earlier one if it starts before the latest end so far, and
    with a later one if the next starts before its own end. Versions that end on or
    before their start cover no day.
    """
    ends = "coalesce(end_date, DATE'9999-12-31')"
    key = ["data_owner", "station_id"]
    sweep = Window.partitionBy(*key, F.expr(f"start_date < {ends}")).orderBy("start_date", "station_info_id")
    measured = stations.withColumns({
        "_current": F.count_if("is_current").over(Window.partitionBy(*key)),
        "_reached": F.max(F.expr(ends)).over(sweep.rowsBetween(Window.unboundedPreceding, -1)),
        "_next": F.lead("start_date").over(sweep)})
    broken = _rules(("one_current", "is_current AND _current > 1"),
                    ("no_overlap", f"start_date < {ends} AND (start_date < _reached OR _next < {ends})"))
    return measured.withColumn("broken", broken).where("size(broken) > 0").drop("_current", "_reached", "_next")


def broken_facts(reads: DataFrame, stations: DataFrame) -> DataFrame:
    """Fact rows that break a rule, with ``broken``, the names of these rules."""
    versions = stations.select("station_info_id", F.struct("data_owner", "station_id").alias("_version"))
    same_reading = Window.partitionBy("data_owner", "station_id", "ingest_datetime", "datetime").orderBy(
        "station_info_id", "pm25_value", "pm25_aqi", "pm25_color_id")
    broken = _rules(
        ("has_version", "station_info_id IS NULL"),
        ("known_version", "station_info_id IS NOT NULL AND _version IS NULL"),
        ("own_version", "_version IS NOT NULL AND NOT (_version.data_owner <=> data_owner AND _version.station_id <=> station_id)"),
        ("right_band", f"NOT (pm25_color_id <=> {pm25_band_sql('pm25_value')})"),
        ("no_repeat", "_number > 1"))
    return reads.withColumn("_number", F.row_number().over(same_reading)).join(versions, "station_info_id", "left").withColumn(
        "broken", broken).where("size(broken) > 0").select(*reads.columns, "broken")


def audit(reads: DataFrame, stations: DataFrame, root: str) -> DataFrame:
    """Rows checked and failed per rule and provider; the failing rows are written under ``root``, by table and rule."""
    spark = reads.sparkSession
    owners = reads.select("data_owner").union(stations.select("data_owner")).distinct()
    counts = None
    for name, table, rules, failing in (("station_info", stations, STATION_RULES, broken_stations(stations)),
                                        ("station_reads", reads, FACT_RULES, broken_facts(reads, stations))):
        failing.withColumn("rule", F.explode("broken")).drop("broken").write.partitionBy("rule").parquet(f"{root}/{name}")
        written = spark.read.schema("data_owner string, rule string").parquet(f"{root}/{name}")
        failed = written.groupBy("rule", F.col("data_owner").alias("_owner")).agg(F.count("*").alias("failed"))
        checked = table.groupBy(F.col("data_owner").alias("_owner")).agg(F.count("*").alias("checked"))
        every = owners.withColumn("rule", F.explode(F.array(*[F.lit(rule) for rule in rules])))
        own = every.join(checked, F.expr("data_owner <=> _owner"), "left").drop("_owner").withColumnRenamed("rule", "_rule")
        part = own.join(failed, F.expr("data_owner <=> _owner AND _rule = rule"), "left").select(
            F.col("_rule").alias("rule"), "data_owner", F.coalesce("checked", F.lit(0)).alias("checked"),
            F.coalesce("failed", F.lit(0)).alias("failed"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def warehouse_audit(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Check the station dimension and the fact table against their rules; failing rows are kept apart."""
    return audit(read_table(spark, tables_dir, "station_reads"), read_table(spark, tables_dir, "station_info"),
                 root or new_run_dir(spark, "audit"))


WAREHOUSE_AUDIT_SQL = f"""
WITH v AS (SELECT *, coalesce(end_date, DATE '9999-12-31') AS until FROM station_info),
s AS (
  SELECT a.data_owner, a.is_current AND EXISTS (
           SELECT 1 FROM v b WHERE b.is_current AND b.station_info_id <> a.station_info_id
            AND b.data_owner IS NOT DISTINCT FROM a.data_owner AND b.station_id IS NOT DISTINCT FROM a.station_id) AS one_current,
         EXISTS (
           SELECT 1 FROM v b WHERE b.station_info_id <> a.station_info_id
            AND b.data_owner IS NOT DISTINCT FROM a.data_owner AND b.station_id IS NOT DISTINCT FROM a.station_id
            AND greatest(a.start_date, b.start_date) < least(a.until, b.until)) AS no_overlap
  FROM v a),
r AS (
  SELECT f.data_owner, f.station_info_id IS NULL AS has_version,
         f.station_info_id IS NOT NULL AND i.station_info_id IS NULL AS known_version,
         i.station_info_id IS NOT NULL AND (f.data_owner IS DISTINCT FROM i.data_owner
                                            OR f.station_id IS DISTINCT FROM i.station_id) AS own_version,
         pm25_color_id IS DISTINCT FROM CASE WHEN pm25_value IS NULL OR isnan(pm25_value) OR pm25_value < 0 THEN 0
           WHEN pm25_value <= 15 THEN 1 WHEN pm25_value <= 25 THEN 2 WHEN pm25_value <= 37.5 THEN 3
           WHEN pm25_value <= 75 THEN 4 ELSE 5 END AS right_band,
         row_number() OVER (PARTITION BY f.data_owner, f.station_id, ingest_datetime, datetime) > 1 AS no_repeat
  FROM station_reads f LEFT JOIN station_info i USING (station_info_id)),
o AS (SELECT data_owner FROM station_info UNION SELECT data_owner FROM station_reads)
{" UNION ALL ".join(
    f"SELECT '{rule}' AS rule, o.data_owner, count(t.data_owner) AS checked, count(*) FILTER (WHERE t.{rule}) AS failed "
    f"FROM o LEFT JOIN {table} t USING (data_owner) GROUP BY o.data_owner"
    for table, rules in (("s", STATION_RULES), ("r", FACT_RULES)) for rule in rules)}
"""


def _record_counts(owner: str, field: str | None) -> tuple[str, str]:
    """SQL for the records and device errors in a provider's payload."""
    if field:
        return f"coalesce(json_array_length(get_json_object(payload, '$.{field}')), 0)", "0"
    devices = "from_json(payload, 'map<string,string>')"
    return ("coalesce(size(json_object_keys(payload)), 0)",
            f"coalesce(size(filter(map_values({devices}), x -> array_contains(json_object_keys(x), 'error'))), 0)")


def delivery_report(snapshots: DataFrame) -> DataFrame:
    """Per provider and clock hour: documents, repeated deliveries, records and device errors; silent hours are zeros.

    Records are counted where a document is read, so only its hash is shuffled. A
    document is repeated if the same provider delivered equal content under the same
    name before; its records don't count again.
    """
    def per_owner(which: int) -> str:
        cases = " ".join(f"WHEN '{owner}' THEN {_record_counts(owner, field)[which]}" for owner, field in RECORDS_IN.items())
        return f"CAST(greatest(0, CASE data_owner {cases} ELSE 0 END) AS BIGINT)"

    counted = snapshots.select(
        "data_owner", "object_name", "ingest_datetime", "snapshot_id", F.sha2("payload", 256).alias("content"),
        F.expr(per_owner(0)).alias("records"), F.expr(per_owner(1)).alias("errors"))
    same = Window.partitionBy("data_owner", "object_name", "content").orderBy("ingest_datetime", "snapshot_id")
    hourly = counted.withColumn("again", F.row_number().over(same) > 1).groupBy(
        "data_owner", trunc_hour("ingest_datetime").alias("hour")).agg(
        F.count("*").alias("documents"), F.count_if("again").alias("repeated"),
        *[F.sum(F.when(F.col("again"), 0).otherwise(F.col(c))).alias(c) for c in ("records", "errors")])
    spine = snapshots.agg(trunc_hour(F.min("ingest_datetime")).alias("first"),
                          trunc_hour(F.max("ingest_datetime")).alias("last")).where("first IS NOT NULL").select(
        F.explode(F.expr("sequence(first, last, INTERVAL 1 HOUR)")).alias("hour")).withColumn(
        "data_owner", F.explode(F.array(*[F.lit(owner) for owner in RECORDS_IN])))
    return spine.join(hourly, ["data_owner", "hour"], "left").select(
        "data_owner", "hour", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("documents", "repeated", "records", "errors")])


def feed_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each provider delivered in every hour."""
    return delivery_report(read_table(spark, tables_dir, "feed_snapshots"))


FEED_DELIVERY_REPORT_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY data_owner, object_name, payload ORDER BY ingest_datetime, snapshot_id) > 1 AS again
  FROM feed_snapshots),
c AS (
  SELECT data_owner, date_trunc('hour', ingest_datetime) AS hour, again,
         CASE WHEN data_owner = 'NT' THEN len(json_keys(payload)) ELSE coalesce(json_array_length(payload, CASE data_owner
           WHEN 'PCD' THEN '$.stations' WHEN 'CCDC' THEN '$.features' ELSE '$.items' END), 0) END AS records,
         CASE WHEN data_owner = 'NT' THEN len(list_filter(json_keys(payload), lambda k:
           list_contains(json_keys(json_extract(payload, '$."' || k || '"')), 'error'))) ELSE 0 END AS errors
  FROM n),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(ingest_datetime)), max(ingest_datetime), INTERVAL 1 HOUR)) AS hour
      FROM feed_snapshots)
SELECT o.data_owner, h.hour, count(c.hour) AS documents, count(*) FILTER (WHERE again) AS repeated,
       coalesce(sum(records) FILTER (WHERE NOT again), 0)::BIGINT AS records,
       coalesce(sum(errors) FILTER (WHERE NOT again), 0)::BIGINT AS errors
FROM h CROSS JOIN (VALUES ('PCD'), ('CCDC'), ('DPM'), ('NT')) o(data_owner)
LEFT JOIN c ON c.data_owner = o.data_owner AND c.hour = h.hour GROUP BY ALL
"""
