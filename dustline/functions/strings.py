"""String, date, number and collection column functions (all native expressions, no UDF)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.functions.timeutil import ntz_micros

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- text --------------------------------------------------------------------------------------

def change_case(c: ColumnLike, mode: str) -> Column:
    """lower, upper, title (every word) or capitalize (first letter only, rest lower)."""
    x = _col(c)
    if mode == "lower":
        return F.lower(x)
    if mode == "upper":
        return F.upper(x)
    if mode == "title":
        return F.initcap(x)
    if mode == "capitalize":
        return F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))
    raise ValueError(mode)


def slice_text(c: ColumnLike, start: int = 0, stop: int | None = None) -> Column:
    """Python-style text slice [start:stop]; negative positions count from the end."""
    x = _col(c)
    n = F.length(x)
    s = F.lit(start) if start >= 0 else F.greatest(n + start, F.lit(0))
    e = n if stop is None else (F.least(F.lit(stop), n) if stop >= 0 else F.greatest(n + stop, F.lit(0)))
    return x.substr(s + 1, F.greatest(e - s, F.lit(0)))


def format_row(template: str, *cols: ColumnLike) -> Column:
    """printf-style formatting of fields, e.g. '%s %s' or '%4.1f'; null if a field is null."""
    fields = [_col(c) for c in cols]
    return F.when(reduce(and_, [c.isNotNull() for c in fields]), F.format_string(template, *fields))


def text_features(df: DataFrame, col: str, token: str = "#", keyword: str | None = None) -> DataFrame:
    """Length, count of a token, and a case-blind keyword flag."""
    x = F.col(col)
    out = df.withColumn(f"{col}_length", F.length(x)).withColumn(
        f"{col}_{'hash' if token == '#' else 'token'}_count", F.size(F.split(x, F.lit(token), -1)) - 1)
    if keyword:
        out = out.withColumn(f"{col}_has_{keyword.lower()}", F.lower(x).contains(keyword.lower()))
    return out


def strip_pattern(c: ColumnLike, pattern: str, replacement: str = "") -> Column:
    """Remove (or replace) a pattern, tidy repeated spaces and trim."""
    return F.trim(F.regexp_replace(F.regexp_replace(_col(c), pattern, replacement), r"\s{2,}", " "))


def extract_groups(df: DataFrame, col: str, pattern: str, names: Sequence[str], types: Sequence[str] | None = None) -> DataFrame:
    """Capture groups to typed columns; a non-matching row gives nulls (not empty strings)."""
    x = F.col(col)
    hit = x.rlike(pattern)
    types = list(types) if types else ["string"] * len(names)
    return df.withColumns({
        n: F.when(hit, F.regexp_extract(x, pattern, i + 1)).try_cast(t) for i, (n, t) in enumerate(zip(names, types))
    })


def split_to_columns(df: DataFrame, col: str, sep: str, names: Sequence[str], type_name: str = "double") -> DataFrame:
    """'budget/revenue' style text to typed columns (try_cast, so bad parts are null)."""
    parts = F.split(F.col(col), sep)
    return df.withColumns({n: F.try_element_at(parts, F.lit(i + 1)).try_cast(type_name) for i, n in enumerate(names)})


def duration_to_minutes(c: ColumnLike) -> Column:
    """'2 hours 5 minutes', '1 hour', '45 minutes' to minutes; text with neither gives null."""
    x = F.lower(_col(c))
    h = F.regexp_extract(x, r"(\d+)\s*hours?", 1)
    m = F.regexp_extract(x, r"(\d+)\s*min(ute)?s?", 1)
    hours = F.when(h != "", h.cast("int")).otherwise(F.lit(0))
    minutes = F.when(m != "", m.cast("int")).otherwise(F.lit(0))
    return F.when((h != "") | (m != ""), hours * 60 + minutes)


def money_to_number(c: ColumnLike) -> Column:
    """'€95.5M' -> 95500000; a final M or K (any case) scales; other currency marks are removed."""
    x = F.trim(_col(c))
    body = F.regexp_replace(x, r"[^0-9.\-]", "")
    scale = (F.when(F.upper(x).endswith("M"), F.lit(1_000_000.0)).when(F.upper(x).endswith("K"), F.lit(1_000.0))
             .otherwise(F.lit(1.0)))
    return F.when(body.rlike(r"^-?[0-9]*\.?[0-9]+$"), body.cast("double") * scale)


def split_list(c: ColumnLike, sep: str) -> Column:
    """Text to an array of trimmed items."""
    return F.transform(F.split(_col(c), sep), lambda s: F.trim(s))


def explode_to_bridge(df: DataFrame, id_col: str, col: str, sep: str, item: str = "item") -> DataFrame:
    """One (id, item) row per list item; a null or empty list keeps one row with a null item."""
    items = F.filter(split_list(F.col(col), sep), lambda s: s != "")
    return df.select(id_col, F.explode_outer(F.when(F.size(items) > 0, items)).alias(item))


def tidy_collections(arr: ColumnLike) -> Column:
    """De-duplicate an array, drop nulls and sort it."""
    return F.array_sort(F.array_distinct(F.filter(_col(arr), lambda x: x.isNotNull())))


def dict_text_to_map(c: ColumnLike, value_type: str = "string") -> Column:
    """JSON or single-quoted dictionary text to a map; unreadable text gives null."""
    return F.from_json(_col(c), f"map<string,{value_type}>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


# --- dates and times ----------------------------------------------------------------------------

def calendar_parts(df: DataFrame, col: str) -> DataFrame:
    """Year, month, day, hour, Monday-zero weekday, full day and month names, and a '0_Mon' label."""
    x = F.col(col)
    wd = F.weekday(x)
    return df.withColumns({
        f"{col}_year": F.year(x), f"{col}_month": F.month(x), f"{col}_day": F.dayofmonth(x), f"{col}_hour": F.hour(x),
        f"{col}_weekday": wd, f"{col}_day_name": F.date_format(x, "EEEE"), f"{col}_month_name": F.date_format(x, "MMMM"),
        f"{col}_weekday_label": F.concat(wd.cast("string"), F.lit("_"), F.date_format(x, "EEE")),
    })


def period_keys(df: DataFrame, col: str) -> DataFrame:
    """Floor to hour and day, and yyyyMM / yyyy-MM / yyyy-MM-dd keys (wall-clock types kept)."""
    x = F.col(col)
    return df.withColumns({
        f"{col}_hour": F.date_trunc("hour", x).cast("timestamp_ntz"), f"{col}_day": F.to_date(x),
        f"{col}_yyyymm": F.date_format(x, "yyyyMM"), f"{col}_month": F.date_format(x, "yyyy-MM"),
        f"{col}_date": F.date_format(x, "yyyy-MM-dd"),
    })


def shift_time(c: ColumnLike, amount: int, unit: str = "days") -> Column:
    x = _col(c)
    if unit == "days":
        return x + F.expr(f"INTERVAL {int(amount)} DAYS")
    if unit == "hours":
        return x + F.expr(f"INTERVAL {int(amount)} HOURS")
    raise ValueError(unit)


def elapsed(df: DataFrame, start: str, end: str) -> DataFrame:
    """Calendar days, whole hours, and a whole days + whole seconds split between two times (exact to the microsecond)."""
    micros = ntz_micros(end) - ntz_micros(start)
    days = F.floor(micros / 86_400_000_000)
    return df.withColumns({
        "elapsed_days": F.datediff(F.to_date(end), F.to_date(start)),
        "elapsed_hours": F.floor(micros / 3_600_000_000).cast("bigint"),
        "elapsed_whole_days": days.cast("bigint"),
        "elapsed_rest_seconds": F.floor((micros - days * 86_400_000_000) / 1_000_000).cast("bigint"),
    })


def age_in_years(c: ColumnLike, as_of: str) -> Column:
    """Difference of calendar years; birthdays are ignored."""
    return F.year(F.lit(as_of).cast("date")) - F.year(_col(c))


def round_number(c: ColumnLike, digits: int = 0, mode: str = "half_up") -> Column:
    """Half away from zero (SQL), half to even (pandas) or truncation toward zero."""
    x = _col(c)
    if mode == "half_up":
        return F.round(x, digits)
    if mode == "half_even":
        return F.bround(x, digits)
    if mode == "truncate":
        return x.cast("bigint")
    raise ValueError(mode)


def power_transform(c: ColumnLike, step: str) -> Column:
    """log, sqrt, cbrt or sqrt of log, null where undefined."""
    x = _col(c).cast("double")
    log_x = F.when(x > 0, F.log(x))
    return {"log": log_x, "sqrt": F.when(x >= 0, F.sqrt(x)), "cbrt": F.cbrt(x),
            "sqrt_log": F.when(log_x >= 0, F.sqrt(log_x))}[step]
