"""The station warehouse: geocoding, the type-2 station dimension and the insert-only fact table.

Parquet tables accept no ``MERGE``, so each merge is a pure function of (old
table, batch) that returns the new table; jobs write it to a new folder and
never over the one being read. All joins are keyed on the natural station key
(``data_owner``, ``station_id``) or the version key, so they shuffle on those keys
(or broadcast the dimension when adaptive execution measures it small).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.functions.timeutil import date_lit, ntz_micros
from dustline.operators.geo import join_point_in_polygon
from dustline.plans import feeds
from dustline.session import new_run_dir
from dustline.sources.batches import batch_path, read_batches, write_batch
from dustline.sources.tables import read_table

DEFAULT_TODAY = date(2026, 12, 1)
STATION_KEY = ["data_owner", "station_id"]
AREA_RENAMES = {
    "tb_idn": "tb_id", "tb_tn": "tb_th", "tb_en": "tb_en",
    "ap_idn": "ap_id", "ap_tn": "ap_th", "ap_en": "ap_en",
    "pv_idn": "pv_id", "pv_tn": "pv_th", "pv_en": "pv_en",
}
AREA_COLUMNS = list(AREA_RENAMES.values())
TRACKED = ["station_name_th", "longitude", "latitude", *AREA_COLUMNS]
DIMENSION_COLUMNS = ["station_info_id", "data_owner", "station_id", "station_name_th", "longitude", "latitude",
                     *AREA_COLUMNS, "start_date", "end_date", "is_current"]
FACT_COLUMNS = ["station_info_id", "ingest_datetime", "datetime", "station_id", "pm25_aqi", "pm25_value",
                "pm25_color_id", "data_owner"]


def _areas_renamed(areas: DataFrame) -> DataFrame:
    return areas.select(*[F.col(k).alias(v) for k, v in AREA_RENAMES.items()], "geometry")


def geocode(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Attach the nine area columns of every area strictly containing each point (or nulls)."""
    return join_point_in_polygon(points, _areas_renamed(areas), area_columns=AREA_COLUMNS)


def geocode_current_stations(stations: DataFrame, areas: DataFrame) -> DataFrame:
    current = stations.where(F.col("is_current")).select(
        "station_info_id", "data_owner", "station_id", "longitude", "latitude"
    )
    return geocode(current, areas)


def geocode_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode_current_stations(read_table(spark, tables_dir, "station_info"), read_table(spark, tables_dir, "admin_areas"))


# --- type-2 station dimension --------------------------------------------------------------

def station_batch(readings: DataFrame, areas: DataFrame, today: date) -> DataFrame:
    """One geocoded row per station key from a day's canonical readings.

    Per key: latest ingest, then latest reading time, then the smallest name and
    coordinates. Should overlapping areas both contain the point, the smallest
    sub-district id is kept so the batch stays one row per key.
    """
    day = readings.where((F.col("ingest_date") == date_lit(today)) & F.col("station_id").isNotNull())
    # A keyed aggregate (partial before the shuffle) rather than a window, so a station reporting every few
    # seconds is reduced map-side. The ordering key sorts ascending: newest ingest and reading time first
    # (negated microseconds), then the smallest name and coordinates with nulls last.
    order = F.struct(
        F.col("ingest_datetime").isNull().alias("i0"), (-ntz_micros("ingest_datetime")).alias("i"),
        F.col("datetime").isNull().alias("d0"), (-ntz_micros("datetime")).alias("d"),
        F.col("station_name_th").isNull().alias("n0"), F.col("station_name_th").alias("n"),
        F.col("longitude").isNull().alias("x0"), F.col("longitude").alias("x"),
        F.col("latitude").isNull().alias("y0"), F.col("latitude").alias("y"),
    )
    latest = day.groupBy(*STATION_KEY).agg(
        F.min_by(F.struct("station_name_th", "longitude", "latitude"), order).alias("_r")
    ).select(*STATION_KEY, "_r.station_name_th", "_r.longitude", "_r.latitude")
    located = geocode(latest, areas)
    w2 = Window.partitionBy(*STATION_KEY).orderBy(F.col("tb_id").asc_nulls_last(), F.col("ap_id").asc_nulls_last())
    return located.withColumn("_rn", F.row_number().over(w2)).where(F.col("_rn") == 1).drop("_rn")


def _same_tracked(left: str, right: str):
    """All tracked fields equal, null-safely (one SQL expression)."""
    return F.expr(" AND ".join(f"{left}.{c} <=> {right}.{c}" for c in TRACKED))


def version_id(today: date):
    """Deterministic, UUID-shaped id of a new version: hash of key, day, tracked values and the version replaced.

    The last part keeps ids apart when a station changes back to earlier values within a day.
    """
    parts = ", ".join(["data_owner", "station_id", f"'{today.isoformat()}'"]
                      + [f"coalesce(CAST({c} AS STRING), char(0))" for c in TRACKED] + ["coalesce(_replaced, '')"])
    h = f"sha2(concat_ws('|', {parts}), 256)"
    pieces = ", ".join(f"substring({h}, {a}, {n})" for a, n in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)])
    return F.expr(f"concat_ws('-', {pieces})")


def scd2_merge(dim: DataFrame, batch: DataFrame, today: date) -> DataFrame:
    """Apply a batch of station rows to the type-2 dimension and return the whole new dimension.

    New key: insert a current row. Key whose batch row differs (null-safely) from
    its current row: close that row (end_date = today, not current) and insert a
    new current row. Keys whose current rows all equal the batch row, however many,
    and keys absent from the batch are untouched. If only some of a key's current
    rows equal it, one of those stays and the others close, so every touched key ends
    with exactly one current row.
    Applying the same batch twice changes nothing.
    """
    d = dim.select(*DIMENSION_COLUMNS).alias("d")
    b = batch.select(*STATION_KEY, *TRACKED).alias("b")
    key_eq = (F.col("d.data_owner") == F.col("b.data_owner")) & (F.col("d.station_id") == F.col("b.station_id"))
    cur = d.where(F.col("is_current"))
    # Current rows of touched keys, with whether they equal the batch row.
    compared = cur.join(b, key_eq, "inner").select(
        F.col("d.station_info_id").alias("station_info_id"), F.col("d.data_owner").alias("data_owner"),
        F.col("d.station_id").alias("station_id"), _same_tracked("d", "b").alias("_same"),
    )
    w = Window.partitionBy(*STATION_KEY)
    keeper = F.min(F.when(F.col("_same"), F.col("station_info_id"))).over(w)
    decided = compared.select("station_info_id", "data_owner", "station_id",
                              (~F.min("_same").over(w) & (F.col("station_info_id") != F.coalesce(keeper, F.lit("")))
                               ).alias("_close"),
                              F.max(F.col("_same").cast("int")).over(w).alias("_any_same"))
    to_close = decided.where(F.col("_close")).select("station_info_id")
    keys_kept = decided.where(F.col("_any_same") == 1).select(*STATION_KEY).distinct()

    closed_ids = to_close.withColumn("_closing", F.lit(True))
    updated = dim.select(*DIMENSION_COLUMNS).join(closed_ids, "station_info_id", "left").select(
        "station_info_id", "data_owner", "station_id", "station_name_th", "longitude", "latitude", *AREA_COLUMNS,
        "start_date",
        F.when(F.col("_closing"), date_lit(today)).otherwise(F.col("end_date")).alias("end_date"),
        F.when(F.col("_closing"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    replaced = decided.where(F.col("_close")).groupBy(*STATION_KEY).agg(F.max("station_info_id").alias("_replaced"))
    changed = batch.select(*STATION_KEY, *TRACKED).join(keys_kept, STATION_KEY, "left_anti")
    inserts = changed.join(replaced, STATION_KEY, "left").select(
        version_id(today).alias("station_info_id"), *STATION_KEY, "station_name_th", "longitude", "latitude",
        *AREA_COLUMNS, date_lit(today).alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    return updated.unionByName(inserts)


def station_dimension_merge_frame(spark: SparkSession, tables_dir: str, today: date = DEFAULT_TODAY) -> DataFrame:
    """Apply a batch of station rows to the type-2 dimension and return the whole new dimension.

    Tables are read from ``tables_dir``.
    """
    readings = feeds.canonical(read_table(spark, tables_dir, "feed_snapshots"), read_table(spark, tables_dir, "nt_devices"))
    batch = station_batch(readings, read_table(spark, tables_dir, "admin_areas"), today)
    # The merge reads the batch several times; written first, the feeds are parsed and located once.
    batch = write_new_version(batch, new_run_dir(spark, "station_batch"))
    return scd2_merge(read_table(spark, tables_dir, "station_info"), batch, today)


def write_new_version(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and return it read back (lineage cut at the write)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def station_dimension_merge(spark: SparkSession, tables_dir: str, today: date = DEFAULT_TODAY) -> DataFrame:
    """The merged dimension, written to a new folder under the shared work folder."""
    merged = station_dimension_merge_frame(spark, tables_dir, today)
    return write_new_version(merged, new_run_dir(spark, "station_info"))


# --- insert-only facts ---------------------------------------------------------------------

def new_facts(facts: DataFrame, readings: DataFrame, dim: DataFrame, today: date) -> DataFrame:
    """A day's readings not yet in the fact table, keyed to the current station version.

    Exact repeats in the batch count once. A reading is new when its
    (data_owner, station_id, ingest_datetime, datetime), compared null-safely, is in
    no fact row; only facts ingested on ``today`` can match, so the fact scan is
    pruned to that day before the anti join.
    """
    batch = readings.where(F.col("ingest_date") == date_lit(today)).drop("ingest_date").distinct()
    cur = dim.where(F.col("is_current")).select(
        F.col("station_info_id"), F.col("data_owner").alias("_o"), F.col("station_id").alias("_s")
    )
    keyed = batch.join(cur, (batch["data_owner"] == cur["_o"]) & (batch["station_id"] == cur["_s"]), "left")
    keyed = keyed.select(*FACT_COLUMNS)
    start = F.lit(today.isoformat()).cast("timestamp_ntz")
    day_facts = facts.where(
        (F.col("ingest_datetime") >= start) & (F.col("ingest_datetime") < start + F.expr("INTERVAL 1 DAY"))
    ).select(
        F.col("data_owner").alias("_o"), F.col("station_id").alias("_s"), F.col("ingest_datetime").alias("_i"),
        F.col("datetime").alias("_d"),
    )
    cond = (
        keyed["data_owner"].eqNullSafe(day_facts["_o"]) & keyed["station_id"].eqNullSafe(day_facts["_s"])
        & keyed["ingest_datetime"].eqNullSafe(day_facts["_i"]) & keyed["datetime"].eqNullSafe(day_facts["_d"])
    )
    return keyed.join(day_facts, cond, "left_anti")


def stored_facts(facts: DataFrame, path: str, day: date | None = None) -> DataFrame:
    """The fact table together with what was appended to the folder ``path`` so far, if anything.

    With ``day``, appended facts of other ingest days are not read.
    """
    appended = read_batches(facts.sparkSession, path)
    given = facts.select(*FACT_COLUMNS)
    if appended is not None and day is not None:
        appended = appended.where(F.col("ingest_date") == date_lit(day))
    return given if appended is None else given.unionByName(appended.select(*FACT_COLUMNS))


def append_facts(new_rows: DataFrame, path: str) -> None:
    """Append new fact rows to a fact folder partitioned by ingest day."""
    new_rows.withColumn("ingest_date", F.to_date("ingest_datetime")).write.mode("append").partitionBy(
        "ingest_date"
    ).parquet(path)


def fact_reads_merge(spark: SparkSession, tables_dir: str, today: date = DEFAULT_TODAY, root: str | None = None) -> DataFrame:
    """Append a day's new readings to the facts under ``root``, keyed to the current station version; the rows appended.

    A reading counts as known if it is in the given fact table or was appended under
    ``root`` before, so repeating a day appends nothing.
    """
    path = f"{root or new_run_dir(spark, 'facts')}/station_reads_appended"
    readings = feeds.canonical(read_table(spark, tables_dir, "feed_snapshots"), read_table(spark, tables_dir, "nt_devices"))
    known = stored_facts(read_table(spark, tables_dir, "station_reads"), path, today)
    fresh = new_facts(known, readings, read_table(spark, tables_dir, "station_info"), today).checkpoint()
    append_facts(fresh, path)
    return fresh


def latest_stations(stations: DataFrame, root: str) -> tuple[DataFrame, int]:
    """The dimension version last written under ``root`` and its number; ``stations`` and -1 if none was."""
    versions = read_batches(stations.sparkSession, f"{root}/station_info")
    if versions is None:
        return stations, -1
    last = versions.agg(F.max("batch")).first()[0]
    return stations.sparkSession.read.parquet(batch_path(f"{root}/station_info", last)), last


def apply_day(readings: DataFrame, day: date, areas: DataFrame, stations: DataFrame, facts: DataFrame,
              root: str) -> tuple[DataFrame, str]:
    """Merge a day's readings into the dimension and facts under ``root``; the new dimension and its folder.

    Starts from the dimension version last written there, or from ``stations`` if none
    was, and appends the facts that neither ``facts`` nor the folder holds. Repeating a
    day appends no fact; repeating the latest one opens no version either.
    """
    spark = readings.sparkSession
    before, last = latest_stations(stations, root)
    write_batch(scd2_merge(before, station_batch(readings, areas, day), day), f"{root}/station_info", last + 1)
    path = batch_path(f"{root}/station_info", last + 1)
    dimension, appended = spark.read.parquet(path), f"{root}/station_reads_appended"
    append_facts(new_facts(stored_facts(facts, appended, day), readings, dimension, day), appended)
    return dimension, path


# --- DuckDB statement of geocode_stations over views named as the tables -------------------

def _duck_inside(ring: str) -> str:
    return (f"(list_sum(list_transform(range(len({ring}) - 1), lambda i: CASE WHEN "
            f"(({ring}[i + 1].lat > s.latitude) <> ({ring}[i + 2].lat > s.latitude)) AND s.longitude < "
            f"({ring}[i + 2].lon - {ring}[i + 1].lon) * (s.latitude - {ring}[i + 1].lat) / "
            f"({ring}[i + 2].lat - {ring}[i + 1].lat) + {ring}[i + 1].lon THEN 1 ELSE 0 END)) % 2 = 1)")


def _duck_edge(ring: str) -> str:
    return (f"COALESCE(list_bool_or(list_transform(range(len({ring}) - 1), lambda i: "
            f"({ring}[i + 2].lon - {ring}[i + 1].lon) * (s.latitude - {ring}[i + 1].lat) - "
            f"({ring}[i + 2].lat - {ring}[i + 1].lat) * (s.longitude - {ring}[i + 1].lon) = 0 AND "
            f"s.longitude BETWEEN least({ring}[i + 1].lon, {ring}[i + 2].lon) AND greatest({ring}[i + 1].lon, {ring}[i + 2].lon) AND "
            f"s.latitude BETWEEN least({ring}[i + 1].lat, {ring}[i + 2].lat) AND greatest({ring}[i + 1].lat, {ring}[i + 2].lat))), false)")


GEOCODE_STATIONS_SQL = f"""
WITH s AS (SELECT station_info_id, data_owner, station_id, longitude, latitude FROM station_info WHERE is_current),
m AS (
  SELECT s.station_info_id, a.tb_idn, a.tb_tn, a.tb_en, a.ap_idn, a.ap_tn, a.ap_en, a.pv_idn, a.pv_tn, a.pv_en
  FROM s JOIN admin_areas a ON s.longitude IS NOT NULL AND s.latitude IS NOT NULL
   AND {_duck_inside('a.geometry[1]')} AND NOT {_duck_edge('a.geometry[1]')}
   AND NOT COALESCE(list_bool_or(list_transform(range(2, len(a.geometry) + 1), lambda k: {_duck_inside('a.geometry[k]')} OR {_duck_edge('a.geometry[k]')})), false)
)
SELECT s.station_info_id, s.data_owner, s.station_id, s.longitude, s.latitude,
       m.tb_idn AS tb_id, m.tb_tn AS tb_th, m.tb_en, m.ap_idn AS ap_id, m.ap_tn AS ap_th, m.ap_en,
       m.pv_idn AS pv_id, m.pv_tn AS pv_th, m.pv_en
FROM s LEFT JOIN m USING (station_info_id)
"""

# DuckDB statement of fact_reads_merge for today = 2026-12-01, built on the canonical readings statement.
FACT_READS_MERGE_SQL = "WITH c AS (" + feeds.CANONICAL_READINGS_SQL + """),
b AS (SELECT DISTINCT ingest_datetime, datetime, data_owner, station_id, station_name_th, longitude, latitude,
             pm25_aqi, pm25_value, pm25_color_id FROM c WHERE ingest_date = DATE '2026-12-01'),
k AS (SELECT s.station_info_id, b.ingest_datetime, b.datetime, b.station_id, b.pm25_aqi, b.pm25_value,
             b.pm25_color_id, b.data_owner
      FROM b LEFT JOIN station_info s ON s.is_current AND s.data_owner = b.data_owner AND s.station_id = b.station_id)
SELECT * FROM k WHERE NOT EXISTS (
  SELECT 1 FROM station_reads f WHERE f.data_owner IS NOT DISTINCT FROM k.data_owner
    AND f.station_id IS NOT DISTINCT FROM k.station_id AND f.ingest_datetime IS NOT DISTINCT FROM k.ingest_datetime
    AND f.datetime IS NOT DISTINCT FROM k.datetime)
"""
