"""The two 24-hour marts served to the public map.

``mart_transaction_24h``: every current station times each of the last 24 hourly
slots, with the newest revision of the reading taken exactly on that hour, or
placeholders. ``mart_accumulation_24h``: one row per current station with its
latest reading, an owner-band label, how many of the 24 hours fell in each band,
and the station's place names.

Plan shape at scale: the fact scan is pruned to three hourly-aligned, recent
readings by predicates that reach Parquet; the newest revision is a keyed
aggregate with map-side combine (``max_by``), not a window sort; the 24 slots
are generated per station with ``explode`` rather than a cross join; the only
shuffle join is keyed on ``station_info_id``. The accumulation mart is one
``groupBy`` over the transaction mart.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.functions.timeutil import BANGKOK_UTC_OFFSET_HOURS, floor_hour, ntz, trunc_hour
from dustline.session import new_run_dir
from dustline.sources.tables import read_table

DEFAULT_NOW = datetime(2026, 11, 30, 23, 59, 59)
# Values the marts write where a slot has no reading.
PLACEHOLDER_TIME = datetime(1990, 1, 1)
PLACEHOLDER_NUMBER = -999
SLOTS = 24

AREA_COLUMNS = ["tb_id", "tb_th", "tb_en", "ap_id", "ap_th", "ap_en", "pv_id", "pv_th", "pv_en"]

TRANSACTION_COLUMNS = [
    "station_info_id", "master_datetime_utc", "datetime_utc", "data_owner", "pm25_aqi", "pm25_value",
    "pm25_color_id", "longitude", "latitude", "tb_id", "ap_id", "pv_id",
]


def latest_revision(reads: DataFrame, now: datetime, hours: int = SLOTS) -> DataFrame:
    """Newest revision per (station_info_id, datetime) of readings from the last ``hours`` hours.

    Both reading time and ingest time must be strictly after ``now - hours``. Ties on
    ingest time go to the larger value. Only readings exactly on an hour, at or before
    the current hour, can fill a slot, so the rest are dropped before the aggregate.
    """
    lower = now - timedelta(hours=hours)
    top = floor_hour(now)
    recent = reads.where(
        (F.col("ingest_datetime") > ntz(lower))
        & (F.col("datetime") > ntz(lower))
        & (F.col("datetime") <= ntz(top))
        & F.col("station_info_id").isNotNull()
    ).where(F.col("datetime") == trunc_hour("datetime"))
    return recent.groupBy("station_info_id", "datetime").agg(
        F.max_by(
            F.struct("pm25_aqi", "pm25_value", "pm25_color_id"),
            F.struct("ingest_datetime", "pm25_value"),
        ).alias("r")
    ).select("station_info_id", "datetime", "r.pm25_aqi", "r.pm25_value", "r.pm25_color_id")


def time_spine(entities: DataFrame, end: datetime, periods: int = SLOTS, column: str = "slot") -> DataFrame:
    """Each entity row repeated for ``periods`` hourly slots ending at the hour of ``end``.

    A generator (``explode``) over a fixed literal array: no cross join, and the
    output partitioning follows the entity table.
    """
    top = floor_hour(end)
    slots = [ntz(top - timedelta(hours=k)) for k in range(periods)]
    return entities.select("*", F.explode(F.array(*slots)).alias(column))


def current_stations(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("is_current"))


def mart_transaction_24h(reads: DataFrame, stations: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Dense 24-hour table: current stations x 24 hourly slots, newest reading or placeholders."""
    spine = time_spine(
        current_stations(stations).select(
            "station_info_id", "data_owner", "longitude", "latitude", "tb_id", "ap_id", "pv_id"
        ),
        now,
    )
    latest = latest_revision(reads, now).withColumnRenamed("station_info_id", "_sid")
    joined = spine.join(
        latest,
        (spine["station_info_id"] == latest["_sid"]) & (spine["slot"] == latest["datetime"]),
        "left",
    )
    shift = F.expr(f"INTERVAL {BANGKOK_UTC_OFFSET_HOURS} HOURS")
    matched = F.col("_sid").isNotNull()
    return joined.select(
        "station_info_id",
        (F.col("slot") - shift).alias("master_datetime_utc"),
        F.coalesce(F.col("datetime") - shift, ntz(PLACEHOLDER_TIME)).alias("datetime_utc"),
        "data_owner",
        F.coalesce(F.col("pm25_aqi"), F.lit(PLACEHOLDER_NUMBER).cast("bigint")).alias("pm25_aqi"),
        F.coalesce(F.round(F.col("pm25_value"), 1), F.lit(float(PLACEHOLDER_NUMBER))).alias("pm25_value"),
        F.when(matched, F.coalesce(F.col("pm25_color_id"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("pm25_color_id"),
        "longitude",
        "latitude",
        "tb_id",
        "ap_id",
        "pv_id",
    )


def mart_accumulation_24h(transaction: DataFrame, stations: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Per current station: latest slot with a reading (else the latest slot), band counts, place names.

    ``transaction`` is the output of :func:`mart_transaction_24h` for the same ``now``.
    """
    placeholder = ntz(PLACEHOLDER_TIME)
    current_utc = floor_hour(now) - timedelta(hours=BANGKOK_UTC_OFFSET_HOURS)
    counts = [
        F.count_if(F.col("pm25_color_id") == k).cast("bigint").alias(f"accum_color_{k}") for k in range(6)
    ]
    summary = transaction.groupBy("station_info_id").agg(
        F.max_by(
            F.struct("datetime_utc", "pm25_aqi", "pm25_value", "pm25_color_id"),
            F.struct((F.col("datetime_utc") != placeholder).alias("has_reading"), F.col("master_datetime_utc")),
        ).alias("c"),
        *counts,
    )
    dim = current_stations(stations).select(
        F.col("station_info_id").alias("_sid"), "data_owner", "longitude", "latitude", *AREA_COLUMNS
    )
    joined = summary.join(dim, summary["station_info_id"] == dim["_sid"], "left")
    return joined.select(
        "station_info_id",
        ntz(current_utc).alias("current_datetime_utc"),
        F.col("c.datetime_utc").alias("datetime_utc"),
        "data_owner",
        F.col("c.pm25_aqi").alias("pm25_aqi"),
        F.col("c.pm25_value").alias("pm25_value"),
        F.col("c.pm25_color_id").alias("pm25_color_id"),
        F.concat(F.col("data_owner"), F.lit("-"), F.col("c.pm25_color_id").cast("string")).alias("pm25_label"),
        *[f"accum_color_{k}" for k in range(6)],
        "longitude",
        "latitude",
        *AREA_COLUMNS,
    )


def _replaced(mart: DataFrame, path: str) -> DataFrame:
    """Write a mart in the place of its last version; returns the written table."""
    mart.write.mode("overwrite").parquet(path)
    return mart.sparkSession.read.parquet(path)


def transaction_24h_job(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW,
                        root: str | None = None) -> DataFrame:
    """The transaction mart over the warehouse tables in ``tables_dir``, written under ``root`` or a new folder."""
    mart = mart_transaction_24h(
        read_table(spark, tables_dir, "station_reads"), read_table(spark, tables_dir, "station_info"), now
    )
    return _replaced(mart, f"{root or new_run_dir(spark, 'marts')}/mart_transaction_24h")


def accumulation_24h_job(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW,
                         root: str | None = None) -> DataFrame:
    """The accumulation mart over the warehouse tables in ``tables_dir``, written under ``root`` or a new folder."""
    stations = read_table(spark, tables_dir, "station_info")
    transaction = mart_transaction_24h(read_table(spark, tables_dir, "station_reads"), stations, now)
    return _replaced(mart_accumulation_24h(transaction, stations, now),
                     f"{root or new_run_dir(spark, 'marts')}/mart_accumulation_24h")


# DuckDB statement of the transaction mart for now = 2026-11-30 23:59:59, over views named as the tables.
TRANSACTION_24H_SQL = """
WITH slots AS (
  SELECT TIMESTAMP '2026-11-30 23:00:00' - k * INTERVAL 1 HOUR AS slot FROM range(24) t(k)
), st AS (
  SELECT * FROM station_info WHERE is_current
), rd AS (
  SELECT station_info_id, datetime, pm25_aqi, pm25_value, pm25_color_id,
         row_number() OVER (PARTITION BY station_info_id, datetime
                            ORDER BY ingest_datetime DESC, pm25_value DESC NULLS LAST) AS rn
  FROM station_reads
  WHERE ingest_datetime > TIMESTAMP '2026-11-29 23:59:59' AND datetime > TIMESTAMP '2026-11-29 23:59:59'
    AND station_info_id IS NOT NULL
)
SELECT st.station_info_id,
       slots.slot - INTERVAL 7 HOUR AS master_datetime_utc,
       COALESCE(rd.datetime - INTERVAL 7 HOUR, TIMESTAMP '1990-01-01 00:00:00') AS datetime_utc,
       st.data_owner,
       COALESCE(rd.pm25_aqi, -999)::BIGINT AS pm25_aqi,
       COALESCE(round(rd.pm25_value, 1), -999.0)::DOUBLE AS pm25_value,
       COALESCE(rd.pm25_color_id, 0)::BIGINT AS pm25_color_id,
       st.longitude, st.latitude, st.tb_id, st.ap_id, st.pv_id
FROM st CROSS JOIN slots
LEFT JOIN rd ON rd.station_info_id = st.station_info_id AND rd.datetime = slots.slot AND rd.rn = 1
"""

# DuckDB statement of the accumulation mart for the same now, built on the statement above.
ACCUMULATION_24H_SQL = (
    "WITH tx AS (" + TRANSACTION_24H_SQL + """),
pick AS (
  SELECT station_info_id,
         arg_max(struct_pack(datetime_utc := datetime_utc, pm25_aqi := pm25_aqi, pm25_value := pm25_value,
                             pm25_color_id := pm25_color_id),
                 struct_pack(h := datetime_utc <> TIMESTAMP '1990-01-01 00:00:00', m := master_datetime_utc)) AS c,
         count(*) FILTER (WHERE pm25_color_id = 0) AS a0,
         count(*) FILTER (WHERE pm25_color_id = 1) AS a1,
         count(*) FILTER (WHERE pm25_color_id = 2) AS a2,
         count(*) FILTER (WHERE pm25_color_id = 3) AS a3,
         count(*) FILTER (WHERE pm25_color_id = 4) AS a4,
         count(*) FILTER (WHERE pm25_color_id = 5) AS a5
  FROM tx GROUP BY station_info_id
)
SELECT p.station_info_id, TIMESTAMP '2026-11-30 16:00:00' AS current_datetime_utc,
       p.c.datetime_utc AS datetime_utc, s.data_owner, p.c.pm25_aqi AS pm25_aqi, p.c.pm25_value AS pm25_value,
       p.c.pm25_color_id AS pm25_color_id, s.data_owner || '-' || CAST(p.c.pm25_color_id AS VARCHAR) AS pm25_label,
       p.a0::BIGINT AS accum_color_0, p.a1::BIGINT AS accum_color_1, p.a2::BIGINT AS accum_color_2,
       p.a3::BIGINT AS accum_color_3, p.a4::BIGINT AS accum_color_4, p.a5::BIGINT AS accum_color_5,
       s.longitude, s.latitude, s.tb_id, s.tb_th, s.tb_en, s.ap_id, s.ap_th, s.ap_en, s.pv_id, s.pv_th, s.pv_en
FROM pick p JOIN station_info s ON s.station_info_id = p.station_info_id AND s.is_current
"""
)


def latest_revision_job(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Newest revision per station version and reading hour over the 24 hours before ``now``."""
    return latest_revision(read_table(spark, tables_dir, "station_reads"), now)


def time_spine_job(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Every current station with each of the 24 hourly slots ending at the hour of ``now``."""
    return time_spine(current_stations(read_table(spark, tables_dir, "station_info")).select("station_info_id"), now)


def latest_or_placeholder(transaction: DataFrame) -> DataFrame:
    """Per station, the newest slot holding a reading (even one valued -999); with none, the newest slot."""
    placeholder = ntz(PLACEHOLDER_TIME)
    return transaction.groupBy("station_info_id").agg(
        F.max_by(F.struct("master_datetime_utc", "datetime_utc", "pm25_aqi", "pm25_value", "pm25_color_id"),
                 F.struct((F.col("datetime_utc") != placeholder).alias("has_reading"), F.col("master_datetime_utc"))
                 ).alias("c")
    ).select("station_info_id", "c.*")


def band_hour_counts(transaction: DataFrame) -> DataFrame:
    """Hours in each band 0..5 per station over the 24 slots; the six counts add up to 24."""
    return transaction.groupBy("station_info_id").agg(
        *[F.count_if(F.col("pm25_color_id") == k).cast("bigint").alias(f"accum_color_{k}") for k in range(6)]
    )


def latest_or_placeholder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the newest slot holding a reading (even one valued -999); with none, the newest slot.

    Tables are read from ``tables_dir``.
    """
    return latest_or_placeholder(transaction_24h_job(spark, tables_dir))


def band_hour_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in each band 0..5 per station over the 24 slots; the six counts add up to 24.

    Tables are read from ``tables_dir``.
    """
    return band_hour_counts(transaction_24h_job(spark, tables_dir))


LATEST_REVISION_SQL = """
SELECT station_info_id, datetime, r.a AS pm25_aqi, r.v AS pm25_value, r.c AS pm25_color_id FROM (
  SELECT station_info_id, datetime, arg_max(struct_pack(a := pm25_aqi, v := pm25_value, c := pm25_color_id),
                                           struct_pack(i := ingest_datetime, v := pm25_value)) AS r
  FROM station_reads
  WHERE ingest_datetime > TIMESTAMP '2026-11-29 23:59:59' AND datetime > TIMESTAMP '2026-11-29 23:59:59'
    AND datetime <= TIMESTAMP '2026-11-30 23:00:00' AND station_info_id IS NOT NULL AND datetime = date_trunc('hour', datetime)
  GROUP BY station_info_id, datetime)
"""

TIME_SPINE_SQL = """
SELECT station_info_id, TIMESTAMP '2026-11-30 23:00:00' - k * INTERVAL 1 HOUR AS slot FROM station_info, range(24) t(k) WHERE is_current
"""

BAND_HOUR_COUNTS_SQL = "WITH tx AS (" + TRANSACTION_24H_SQL + """)
SELECT station_info_id, count(*) FILTER (WHERE pm25_color_id = 0) AS accum_color_0, count(*) FILTER (WHERE pm25_color_id = 1) AS accum_color_1,
  count(*) FILTER (WHERE pm25_color_id = 2) AS accum_color_2, count(*) FILTER (WHERE pm25_color_id = 3) AS accum_color_3,
  count(*) FILTER (WHERE pm25_color_id = 4) AS accum_color_4, count(*) FILTER (WHERE pm25_color_id = 5) AS accum_color_5
FROM tx GROUP BY station_info_id
"""
