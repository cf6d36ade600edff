"""Feed discovery: raw provider JSON snapshots to typed rows, and the shared reading schema.

Four providers deliver hourly JSON documents (``feed_snapshots.payload``). Each
payload is parsed with a declared schema (``from_json``; undeclared fields such as
PCD's forecast list are pruned at parse time), its record array exploded, nested
names flattened and normalised, and the leaves typed. ``canonical_readings`` then
maps all four to one 11-column reading schema with a recomputed PM2.5 band.

Everything is native expressions over the snapshot table: the parse, explode and
casts run in whole-stage code generation, partitioned as the snapshots are. The
only join is NT's lookup of the small device list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from dustline.functions.pollution import pm25_band_sql
from dustline.functions.timeutil import to_bangkok_wall_clock_sql
from dustline.operators.nested import blank_to_null_sql, flatten_record, ident, loose_number_sql, strict_number_sql
from dustline.session import new_run_dir
from dustline.sources.sinks import stage_batch, write_partitions
from dustline.sources.tables import read_table


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


def _struct(*fields) -> StructType:
    out = []
    for f in fields:
        out += f if isinstance(f, list) else [f]
    return StructType(out)


_READING = _struct(_s("color_id", "aqi", "value"))

# PCD envelope: {stations: [...]}, every leaf read as text. The forecast list is not declared.
PCD_RECORD = _struct(
    _s("stationID", "nameTH", "nameEN", "areaTH", "areaEN", "stationType", "lat", "long"),
    StructField(
        "AQILast",
        _struct(
            _s("date", "time"),
            *[StructField(p, _READING) for p in ["PM25", "PM10", "O3", "CO", "NO2", "SO2"]],
            StructField("AQI", _struct(_s("color_id", "aqi", "param"))),
        ),
    ),
)
PCD_SCHEMA = StructType([StructField("stations", ArrayType(PCD_RECORD))])

# CCDC GeoJSON: {features: [{type, geometry, properties: {...}}]}; only properties are kept.
CCDC_PROPERTIES = _struct(
    _s("id", "dustboy_id", "dustboy_name", "province_id", "dustboy_lon", "dustboy_lat", "pm25", "pm10", "temp",
       "humid", "atmospheric", "daily_pm25", "pm25_th_aqi", "pm25_us_aqi", "log_datetime")
)
CCDC_SCHEMA = StructType([StructField("features", ArrayType(StructType([StructField("properties", CCDC_PROPERTIES)])))])

# DPM envelope: {items: [...], total}. Field order matters: the first of two colliding names wins.
DPM_RECORD = _struct(
    _s("stationFullname"),
    StructField("airQualityDataHourly", _struct(_s("pM25", "pM10", "nO2", "time", "createdAt"))),
    StructField(
        "station",
        _struct(
            _s("provinceId"),
            StructField("province", _struct(_s("id", "nameTh"))),
            _s("longitude", "latitude", "contactName", "contactPhone", "installedAt"),
        ),
    ),
    StructField("stationDevice", _struct(_s("serialNumber", "active"))),
    StructField("province", _struct(_s("id", "nameEn"))),
)
DPM_SCHEMA = StructType([StructField("items", ArrayType(DPM_RECORD))])

# NT: {<device id>: {result: {data: [...]}} or {error, status}}.
NT_DATA = _struct(
    _s("device", "timestamp", "pm1", "pm2_5", "pm10", "temperature", "humidity", "pressure", "wind_direction",
       "wind_speed", "aqi", "pollution_level", "is_forecast")
)
NT_ENTRY = _struct(
    StructField("result", StructType([StructField("data", ArrayType(NT_DATA))])), _s("error", "status")
)
NT_SCHEMA = MapType(StringType(), NT_ENTRY)

# Whole text cells that PCD uses to mean "no value".
PCD_SENTINELS = ["-1", "-999"]
PCD_POLLUTANTS = ["pm25", "pm10", "o3", "co", "no2", "so2"]
# Columns dropped from every discovery table because they hold personal contact details.
PII_TERMS = ["contact"]
# Buddhist-era years are this much ahead of Gregorian ones; years from the threshold on are Buddhist.
BUDDHIST_YEAR_OFFSET = 543
BUDDHIST_YEAR_THRESHOLD = 2400


def _snapshots_of(snapshots: DataFrame, owner: str) -> DataFrame:
    return snapshots.where(F.col("data_owner") == owner)


INGEST_COLUMNS_SQL = ["ingest_datetime", "to_date(ingest_datetime) AS ingest_date"]


# --- PCD -----------------------------------------------------------------------------------

PCD_TEXT = ["station_id", "name_th", "name_en", "area_th", "area_en", "station_type"]


def _pcd_clean(c: str) -> str:
    x = ident(c)
    sentinels = ", ".join(f"'{v}'" for v in PCD_SENTINELS)
    return f"CASE WHEN {x} IN ({sentinels}) THEN NULL ELSE {blank_to_null_sql(x)} END"


def discover_pcd(snapshots: DataFrame) -> DataFrame:
    """One typed row per PCD station record; '-1' / '-999' and blank cells become null.

    A value that is still not a number after those rules fails the batch.
    """
    recs = _snapshots_of(snapshots, "PCD").select(
        "ingest_datetime", F.explode(F.from_json("payload", PCD_SCHEMA).getField("stations")).alias("r")
    )
    flat = flatten_record(recs, "r", PCD_RECORD, keep=["ingest_datetime"], strip_prefixes=["aqilast_"])
    cleaned = flat.selectExpr("ingest_datetime", *[f"{_pcd_clean(c)} AS {ident(c)}" for c in flat.columns[1:]])
    typed = [ident(c) for c in PCD_TEXT]
    typed += [f"{strict_number_sql(ident(c), 'double', c)} AS {ident(c)}" for c in ("lat", "long")]
    typed += ["`date`", "`time`"]
    typed += [f"{strict_number_sql(ident(c), 'bigint', c)} AS {ident(c)}" for c in ("aqi_color_id", "aqi_aqi")]
    typed += ["aqi_param"]
    for p in PCD_POLLUTANTS:
        for suffix, kind in (("color_id", "bigint"), ("aqi", "bigint"), ("value", "double")):
            c = f"{p}_{suffix}"
            typed.append(f"{strict_number_sql(ident(c), kind, c)} AS {ident(c)}")
    return cleaned.selectExpr(*typed, *INGEST_COLUMNS_SQL)


# --- CCDC ----------------------------------------------------------------------------------

CCDC_DOUBLES = ["dustboy_lon", "dustboy_lat", "pm25", "pm10", "temp", "humid", "atmospheric", "daily_pm25"]
CCDC_LONGS = ["pm25_th_aqi", "pm25_us_aqi"]
CCDC_TEXT = ["id", "dustboy_id", "dustboy_name", "province_id"]


def valid_coordinates(lon: Column, lat: Column) -> Column:
    """Non-blank numeric coordinates with longitude in [-180, 180] and latitude in [-90, 90]."""
    return lon.isNotNull() & lat.isNotNull() & lon.between(-180, 180) & lat.between(-90, 90)


def discover_ccdc(snapshots: DataFrame) -> DataFrame:
    """One typed row per CCDC feature with usable coordinates; thousands separators removed."""
    feats = _snapshots_of(snapshots, "CCDC").select(
        "ingest_datetime", F.explode(F.from_json("payload", CCDC_SCHEMA).getField("features")).alias("f")
    ).select("ingest_datetime", F.col("f.properties").alias("r"))
    flat = flatten_record(feats, "r", CCDC_PROPERTIES, keep=["ingest_datetime"])
    typed = flat.selectExpr(
        "ingest_datetime",
        *[f"{blank_to_null_sql(ident(c))} AS {ident(c)}" for c in CCDC_TEXT],
        *[f"{loose_number_sql(blank_to_null_sql(ident(c)), 'double')} AS {ident(c)}" for c in CCDC_DOUBLES],
        *[f"{loose_number_sql(blank_to_null_sql(ident(c)), 'bigint')} AS {ident(c)}" for c in CCDC_LONGS],
        f"TRY_CAST({blank_to_null_sql('log_datetime')} AS TIMESTAMP_NTZ) AS log_datetime",
    )
    kept = typed.where(valid_coordinates(F.col("dustboy_lon"), F.col("dustboy_lat")))
    return kept.selectExpr(*CCDC_TEXT, *CCDC_DOUBLES, *CCDC_LONGS, "log_datetime", *INGEST_COLUMNS_SQL)


# --- DPM -----------------------------------------------------------------------------------

def buddhist_to_gregorian_sql(x: str) -> str:
    """SQL form of :func:`buddhist_to_gregorian` over a SQL expression ``x``."""
    t = f"trim({x})"
    year = f"TRY_CAST(substring({t}, 1, 4) AS INT)"
    fixed = (f"CASE WHEN {year} >= {BUDDHIST_YEAR_THRESHOLD} "
             f"THEN concat(lpad(CAST({year} - {BUDDHIST_YEAR_OFFSET} AS STRING), 4, '0'), substring({t}, 5)) ELSE {t} END")
    return f"TRY_CAST({fixed} AS TIMESTAMP_NTZ)"


def buddhist_to_gregorian(c: str) -> Column:
    """Wall-clock time from text (column ``c``) whose year may be Buddhist era (year >= 2400: subtract 543).

    The year is rewritten in the text before parsing, so a Buddhist leap day such as
    2567-02-29 parses as 2024-02-29.
    """
    return F.expr(buddhist_to_gregorian_sql(ident(c)))


DPM_DOUBLES = ["air_quality_data_hourly_pm25", "air_quality_data_hourly_pm10", "air_quality_data_hourly_no2",
               "station_longitude", "station_latitude"]
DPM_TIMES = ["air_quality_data_hourly_time", "air_quality_data_hourly_created_at", "station_installed_at"]
DPM_COLUMNS = [
    "station_fullname", "air_quality_data_hourly_pm25", "air_quality_data_hourly_pm10", "air_quality_data_hourly_no2",
    "air_quality_data_hourly_time", "air_quality_data_hourly_created_at", "station_province_id",
    "station_province_name_th", "station_longitude", "station_latitude", "station_installed_at",
    "station_device_serial_number", "station_device_active", "province_id", "province_name_en",
]


def _dpm_typed(c: str) -> str:
    v = blank_to_null_sql(ident(c))
    if c in DPM_DOUBLES:
        return f"TRY_CAST({v} AS DOUBLE) AS {ident(c)}"
    if c in DPM_TIMES:
        return f"{buddhist_to_gregorian_sql(v)} AS {ident(c)}"
    if c == "station_device_active":
        return f"TRY_CAST(lower(trim({v})) AS BOOLEAN) AS {ident(c)}"
    return f"{v} AS {ident(c)}"


def discover_dpm(snapshots: DataFrame) -> DataFrame:
    """One typed row per DPM item; contact columns dropped; Buddhist-era times converted."""
    items = _snapshots_of(snapshots, "DPM").select(
        "ingest_datetime", F.explode(F.from_json("payload", DPM_SCHEMA).getField("items")).alias("r")
    )
    flat = flatten_record(items, "r", DPM_RECORD, keep=["ingest_datetime"], drop_terms=PII_TERMS)
    return flat.selectExpr(*[_dpm_typed(c) for c in DPM_COLUMNS], *INGEST_COLUMNS_SQL)


# --- NT ------------------------------------------------------------------------------------

NT_DOUBLES = ["pm1", "pm2_5", "pm10", "temperature", "humidity", "pressure", "wind_direction", "wind_speed"]
NT_DEVICE_COLUMNS = ["dev_id", "id", "type", "name", "subdistrict", "district", "province_code", "province",
                     "zipcode", "region", "longitude", "latitude"]


def _nt_entries(snapshots: DataFrame) -> DataFrame:
    return _snapshots_of(snapshots, "NT").select(
        "ingest_datetime", F.explode(F.from_json("payload", NT_SCHEMA)).alias("device_key", "entry")
    )


def discover_nt(snapshots: DataFrame, devices: DataFrame) -> DataFrame:
    """One typed row per NT data element, with the matching device-list rows (or nulls).

    Entries holding an error give no rows here; see :func:`discover_nt_errors`.
    Identical repeated device rows count once; the device list is a small lookup
    that adaptive execution broadcasts when its measured size allows.
    """
    data = _nt_entries(snapshots).where(F.col("entry.error").isNull()).select(
        "ingest_datetime", F.explode(F.col("entry.result.data")).alias("r")
    )
    typed = data.selectExpr(
        "r.device AS device", "TRY_CAST(trim(r.timestamp) AS TIMESTAMP) AS timestamp",
        *[f"TRY_CAST(r.{c} AS DOUBLE) AS {c}" for c in NT_DOUBLES],
        "CAST(TRY_CAST(r.aqi AS DOUBLE) AS BIGINT) AS aqi", "r.pollution_level AS pollution_level",
        "TRY_CAST(lower(r.is_forecast) AS BOOLEAN) AS is_forecast", "ingest_datetime",
    )
    devs = devices.select(*NT_DEVICE_COLUMNS).distinct()
    joined = typed.join(devs, typed["device"] == devs["dev_id"], "left")
    return joined.selectExpr(
        "device", "timestamp", *NT_DOUBLES, "aqi", "pollution_level", "is_forecast", *NT_DEVICE_COLUMNS,
        *INGEST_COLUMNS_SQL,
    )


def discover_nt_errors(snapshots: DataFrame) -> DataFrame:
    """The quarantined NT entries that carry an error instead of data."""
    return _nt_entries(snapshots).where(F.col("entry.error").isNotNull()).select(
        F.col("device_key").alias("device"), F.col("entry.error").alias("error"), "ingest_datetime"
    )


# --- shared reading schema -----------------------------------------------------------------

CANONICAL_COLUMNS = ["ingest_datetime", "datetime", "data_owner", "station_id", "station_name_th", "longitude",
                     "latitude", "pm25_aqi", "pm25_value", "pm25_color_id", "ingest_date"]

# DPM station names start with a two-letter, two-digit code and a dash ("ab12 - name").
DPM_NAME_CODE = r"^[a-zA-Z]{2}[0-9]{2}\s*-\s*"


def _canonical(df: DataFrame, owner: str, station_id: str, name: str, when: str, lon: str, lat: str, value: str,
               aqi: str) -> DataFrame:
    """Map one discovery table to the shared schema; arguments are SQL expressions over its columns."""
    return df.selectExpr(
        "ingest_datetime", f"CAST({when} AS TIMESTAMP_NTZ) AS datetime", f"'{owner}' AS data_owner",
        f"CAST({station_id} AS STRING) AS station_id", f"CAST({name} AS STRING) AS station_name_th",
        f"CAST({lon} AS DOUBLE) AS longitude", f"CAST({lat} AS DOUBLE) AS latitude",
        f"CAST({aqi} AS BIGINT) AS pm25_aqi", f"CAST({value} AS DOUBLE) AS pm25_value",
        f"{pm25_band_sql(value)} AS pm25_color_id", "ingest_date",
    )


def canonical_from_discovery(pcd: DataFrame, ccdc: DataFrame, dpm: DataFrame, nt: DataFrame) -> DataFrame:
    """Map the four discovery tables to the shared 11-column reading schema; all rows kept."""
    dpm_name = "regexp_replace(station_fullname, '" + DPM_NAME_CODE.replace("\\", "\\\\") + "', '')"
    parts = [
        _canonical(pcd, "PCD", "station_id", "name_th", "TRY_CAST(concat(`date`, ' ', `time`) AS TIMESTAMP_NTZ)",
                   "`long`", "lat", "pm25_value", "pm25_aqi"),
        _canonical(ccdc, "CCDC", "dustboy_id", "dustboy_name", "log_datetime", "dustboy_lon", "dustboy_lat", "pm25",
                   "pm25_th_aqi"),
        _canonical(dpm, "DPM", "station_device_serial_number", dpm_name, "air_quality_data_hourly_time",
                   "station_longitude", "station_latitude", "air_quality_data_hourly_pm25", "NULL"),
        _canonical(nt, "NT", "dev_id", "name", to_bangkok_wall_clock_sql("`timestamp`"), "longitude", "latitude",
                   "pm2_5", "aqi"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def canonical(snapshots: DataFrame, devices: DataFrame) -> DataFrame:
    return canonical_from_discovery(
        discover_pcd(snapshots), discover_ccdc(snapshots), discover_dpm(snapshots), discover_nt(snapshots, devices)
    )


# --- jobs over a folder of tables ----------------------------------------------------------

def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_snapshots")


def _devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nt_devices")


def _stored(discovered: DataFrame, owner: str) -> DataFrame:
    """Write discovery rows by provider and ingest day; returns the written rows."""
    spark = discovered.sparkSession
    path = new_run_dir(spark, "discovery")
    write_partitions(discovered.withColumn("data_owner", F.lit(owner)), path, ["data_owner", "ingest_date"])
    return spark.read.schema(discovered.schema).parquet(path).select(*discovered.columns)


def discover_pcd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per PCD station record; '-1' / '-999' and blank cells become null.

    Tables are read from ``tables_dir``.
    """
    return _stored(discover_pcd(_snapshots(spark, tables_dir)), "PCD")


def discover_ccdc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per CCDC feature with usable coordinates; thousands separators removed.

    Tables are read from ``tables_dir``.
    """
    return _stored(discover_ccdc(_snapshots(spark, tables_dir)), "CCDC")


def discover_dpm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per DPM item; contact columns dropped; Buddhist-era times converted.

    Tables are read from ``tables_dir``.
    """
    return _stored(discover_dpm(_snapshots(spark, tables_dir)), "DPM")


def discover_nt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per NT data element, with the matching device-list rows (or nulls).

    Error entries are written to a folder of their own.
    """
    snapshots = _snapshots(spark, tables_dir)
    discover_nt_errors(snapshots).write.parquet(new_run_dir(spark, "nt-errors"))
    return _stored(discover_nt(snapshots, _devices(spark, tables_dir)), "NT")


def canonical_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All providers' readings in the shared schema, staged and then written by ingest day.

    An empty batch is refused.
    """
    readings = canonical(_snapshots(spark, tables_dir), _devices(spark, tables_dir))
    root = new_run_dir(spark, "readings")
    write_partitions(stage_batch(readings, f"{root}/staging"), f"{root}/processed", ["ingest_date"])
    return spark.read.schema(readings.schema).parquet(f"{root}/processed").select(*readings.columns)


# --- DuckDB statement of canonical_readings over views named as the tables ---------------

def _duck_text(expr: str, sentinels: bool = False) -> str:
    nulls = " OR v IN ('-1', '-999')" if sentinels else ""
    return f"(SELECT CASE WHEN trim(v) = ''{nulls} THEN NULL ELSE v END FROM (SELECT {expr} AS v))"


_DUCK_BAND = """CASE WHEN v IS NULL OR isnan(v) OR v < 0 THEN 0 WHEN v <= 15 THEN 1 WHEN v <= 25 THEN 2
  WHEN v <= 37.5 THEN 3 WHEN v <= 75 THEN 4 ELSE 5 END"""

CANONICAL_READINGS_SQL = f"""
WITH pcd AS (
  SELECT ingest_datetime, unnest(CAST(json_extract(payload, '$.stations') AS JSON[])) AS r
  FROM feed_snapshots WHERE data_owner = 'PCD'),
pcd_rows AS (
  SELECT ingest_datetime,
    TRY_CAST({_duck_text("r->'AQILast'->>'date'", True)} || ' ' || {_duck_text("r->'AQILast'->>'time'", True)} AS TIMESTAMP) AS datetime,
    'PCD' AS data_owner, {_duck_text("r->>'stationID'", True)} AS station_id, {_duck_text("r->>'nameTH'", True)} AS station_name_th,
    CAST({_duck_text("r->>'long'", True)} AS DOUBLE) AS longitude, CAST({_duck_text("r->>'lat'", True)} AS DOUBLE) AS latitude,
    CAST(trunc(CAST({_duck_text("r->'AQILast'->'PM25'->>'aqi'", True)} AS DOUBLE)) AS BIGINT) AS pm25_aqi,
    CAST({_duck_text("r->'AQILast'->'PM25'->>'value'", True)} AS DOUBLE) AS v
  FROM pcd),
ccdc AS (
  SELECT ingest_datetime, unnest(CAST(json_extract(payload, '$.features') AS JSON[]))->'properties' AS p
  FROM feed_snapshots WHERE data_owner = 'CCDC'),
ccdc_rows AS (
  SELECT ingest_datetime, TRY_CAST({_duck_text("p->>'log_datetime'")} AS TIMESTAMP) AS datetime, 'CCDC' AS data_owner,
    {_duck_text("p->>'dustboy_id'")} AS station_id, {_duck_text("p->>'dustboy_name'")} AS station_name_th,
    TRY_CAST(replace({_duck_text("p->>'dustboy_lon'")}, ',', '') AS DOUBLE) AS longitude,
    TRY_CAST(replace({_duck_text("p->>'dustboy_lat'")}, ',', '') AS DOUBLE) AS latitude,
    CAST(trunc(TRY_CAST(replace({_duck_text("p->>'pm25_th_aqi'")}, ',', '') AS DOUBLE)) AS BIGINT) AS pm25_aqi,
    TRY_CAST(replace({_duck_text("p->>'pm25'")}, ',', '') AS DOUBLE) AS v
  FROM ccdc),
dpm AS (
  SELECT ingest_datetime, unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS r
  FROM feed_snapshots WHERE data_owner = 'DPM'),
dpm_rows AS (
  SELECT ingest_datetime,
    (SELECT TRY_CAST(CASE WHEN TRY_CAST(substr(t, 1, 4) AS INTEGER) >= 2400
                          THEN lpad(CAST(TRY_CAST(substr(t, 1, 4) AS INTEGER) - 543 AS VARCHAR), 4, '0') || substr(t, 5)
                          ELSE t END AS TIMESTAMP)
     FROM (SELECT trim({_duck_text("r->'airQualityDataHourly'->>'time'")}) AS t)) AS datetime,
    'DPM' AS data_owner, {_duck_text("r->'stationDevice'->>'serialNumber'")} AS station_id,
    regexp_replace({_duck_text("r->>'stationFullname'")}, '^[a-zA-Z]{{2}}[0-9]{{2}}\\s*-\\s*', '') AS station_name_th,
    TRY_CAST({_duck_text("r->'station'->>'longitude'")} AS DOUBLE) AS longitude,
    TRY_CAST({_duck_text("r->'station'->>'latitude'")} AS DOUBLE) AS latitude,
    CAST(NULL AS BIGINT) AS pm25_aqi,
    TRY_CAST({_duck_text("r->'airQualityDataHourly'->>'pM25'")} AS DOUBLE) AS v
  FROM dpm),
nt_keys AS (
  SELECT ingest_datetime, payload, unnest(json_keys(payload)) AS k FROM feed_snapshots WHERE data_owner = 'NT'),
nt AS (
  SELECT ingest_datetime, unnest(CAST(json_extract(payload, '$."' || k || '".result.data') AS JSON[])) AS r
  FROM nt_keys WHERE json_extract(payload, '$."' || k || '".error') IS NULL),
devs AS (SELECT DISTINCT dev_id, name, longitude, latitude FROM nt_devices),
nt_rows AS (
  SELECT nt.ingest_datetime,
    make_timestamp(epoch_us(CAST(trim(r->>'timestamp') AS TIMESTAMPTZ)) + CAST(25200000000 AS BIGINT)) AS datetime,
    'NT' AS data_owner, d.dev_id AS station_id, d.name AS station_name_th, d.longitude, d.latitude,
    CAST(trunc(TRY_CAST(r->>'aqi' AS DOUBLE)) AS BIGINT) AS pm25_aqi, TRY_CAST(r->>'pm2_5' AS DOUBLE) AS v
  FROM nt LEFT JOIN devs d ON d.dev_id = r->>'device'),
u AS (
  SELECT * FROM pcd_rows UNION ALL
  SELECT * FROM ccdc_rows WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 UNION ALL
  SELECT * FROM dpm_rows UNION ALL SELECT * FROM nt_rows)
SELECT ingest_datetime, datetime, data_owner, station_id, station_name_th, longitude, latitude, pm25_aqi,
       v AS pm25_value, CAST({_DUCK_BAND} AS BIGINT) AS pm25_color_id, CAST(ingest_datetime AS DATE) AS ingest_date
FROM u
"""
