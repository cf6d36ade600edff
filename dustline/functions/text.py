"""Text-to-value column functions: numbers with separators and suffixes, dates in several layouts, recoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Three-letter English month names in calendar order, for dates written as text.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_number(c: ColumnLike) -> Column:
    """'45,000' -> 45000; '฿52,500.50' -> 52500.5; '48.3k' -> 48300; '2M' -> 2000000.

    Text is trimmed, commas and currency signs are removed, and a final k or m (any
    case) scales the number. Blank, 'NaN', '-' and anything else that is not a plain
    decimal number give null (no Python UDF: regular expressions and casts only).
    """
    t = F.regexp_replace(F.trim(_col(c)), r"[,\p{Sc}]", "")
    suffix = F.lower(F.substring(t, -1, 1))
    scale = F.when(suffix == "k", F.lit(1_000.0)).when(suffix == "m", F.lit(1_000_000.0)).otherwise(F.lit(1.0))
    body = F.trim(F.regexp_replace(t, r"[kKmM]$", ""))
    return F.when(body.rlike(_NUMBER), body.cast("double") * scale)


def recode(c: ColumnLike, mapping: Mapping[str, str | int | bool], default=None, normalise: bool = True) -> Column:
    """Dictionary lookup; unmapped values give ``default`` (null by default) and null stays null."""
    key = F.lower(F.trim(_col(c))) if normalise else _col(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k.lower() if normalise else k), F.lit(v)]
    hit = F.try_element_at(F.create_map(*pairs), key)
    if default is None:
        return hit
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.coalesce(hit, F.lit(default)))


def parse_date_text(c: ColumnLike) -> Column:
    """'yyyy-MM-dd' or 'dd/MM/yyyy' to a date; anything else (or an impossible date) to null."""
    t = F.trim(_col(c))
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t)
    dmy = F.when(
        t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2)),
    )
    return F.coalesce(iso, dmy).try_cast("date")


def parse_timestamp_text(c: ColumnLike) -> Column:
    """ISO 'yyyy-MM-dd HH:mm:ss' or 'EEE MMM dd HH:mm:ss yyyy' to wall-clock ``timestamp_ntz``.

    The second layout is rewritten to ISO with a month lookup (the weekday is
    dropped, as Spark's parser rejects a leading day name); both are then cast,
    which involves no time zone.
    """
    t = F.trim(_col(c))
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, 1) for x in (F.lit(m), F.lit(f"{i:02d}"))])
    pattern = r"^[A-Za-z]{3}\s+([A-Za-z]{3})\s+([0-9]{1,2})\s+([0-9]{2}:[0-9]{2}:[0-9]{2})\s+([0-9]{4})$"
    month = F.try_element_at(months, F.lower(F.regexp_extract(t, pattern, 1)))
    rewritten = F.when(
        t.rlike(pattern),
        F.concat(F.regexp_extract(t, pattern, 4), F.lit("-"), month, F.lit("-"),
                 F.lpad(F.regexp_extract(t, pattern, 2), 2, "0"), F.lit(" "), F.regexp_extract(t, pattern, 3)),
    )
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"), t)
    return F.coalesce(iso, rewritten).try_cast("timestamp_ntz")


def split_items(c: ColumnLike, sep: str) -> Column:
    """Delimited text to an array of trimmed, non-empty items; null stays null."""
    items = F.transform(F.split(_col(c), sep), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


def flag_name(prefix: str, item: str) -> str:
    return f"{prefix}_{item.strip().lower().replace(' ', '_')}"


def multi_hot(c: ColumnLike, sep: str, items: Sequence[str], prefix: str) -> list[Column]:
    """One 0/1 column per known item of a delimited answer; a null answer gives all zeros."""
    arr = split_items(c, sep)
    return [
        F.coalesce(F.array_contains(arr, item).cast("int"), F.lit(0)).alias(flag_name(prefix, item)) for item in items
    ]
