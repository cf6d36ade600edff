"""PM2.5 band and colour as native column expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive) of PM2.5 bands 1..4 in micrograms per cubic metre; above the last is band 5.
PM25_BAND_UPPER = [15.0, 25.0, 37.5, 75.0]

# Display colour of bands 1..5, in band order.
PM25_BAND_COLOURS = ["blue", "green", "yellow", "orange", "red"]


def pm25_band_sql(x: str) -> str:
    """SQL form of :func:`pm25_band` over a SQL expression ``x``."""
    v = f"TRY_CAST({x} AS DOUBLE)"
    cases = " ".join(f"WHEN {v} <= {upper} THEN {band}" for band, upper in enumerate(PM25_BAND_UPPER, start=1))
    return f"CAST(CASE WHEN {v} IS NULL OR isnan({v}) OR {v} < 0 THEN 0 {cases} ELSE 5 END AS BIGINT)"


def pm25_band(c: Column | str) -> Column:
    """Band 1..5 of a PM2.5 value; 0 when it is null, NaN, negative or not a number.

    Text is accepted and read as a number first. NaN is tested before the ranges
    because Spark orders NaN above every number.
    """
    if isinstance(c, str):
        return F.expr(pm25_band_sql(f"`{c}`"))
    col = c
    v = col.try_cast("double")
    expr = F.when(v.isNull() | F.isnan(v) | (v < 0), F.lit(0))
    for band, upper in enumerate(PM25_BAND_UPPER, start=1):
        expr = expr.when(v <= upper, F.lit(band))
    return expr.otherwise(F.lit(5)).cast("bigint")


def pm25_colour(c: Column | str) -> Column:
    """Colour name of a PM2.5 value's band, null for band 0."""
    band = pm25_band(c)
    return F.when(band > 0, F.get(F.array(*[F.lit(x) for x in PM25_BAND_COLOURS]), (band - 1).cast("int")))
