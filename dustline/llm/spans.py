"""Spans found in texts, as (kind, start, end) in code points: reports of them, and texts without them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.session import ship_package

Finder = Callable[[str], list[tuple[str, int, int]]]


def find_spans(docs: DataFrame, find: Finder) -> DataFrame:
    """(doc_id, spans) with what ``find`` finds in every whole text; a null text counts as empty."""
    ship_package(docs.sparkSession)
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x)) for x in find(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], names=["doc_id", "spans"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def span_report(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Counts of ``kinds``, a digest of their spans as kind:start:end, and all spans in that form."""
    def joined(which: str):
        return F.expr(f"array_join(transform({which}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")

    listed = ", ".join(f"'{kind}'" for kind in kinds)
    counts = [F.expr(f"CAST(size(filter(spans, x -> x.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(f"filter(spans, x -> x.kind IN ({listed}))"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def without_spans(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with each span replaced by ``mark``; overlapping ones together by one."""
    parts, at = [], 0
    for _, start, end in spans:
        if end > at:
            parts += [text[at:start], mark] if start >= at else []
            at = end
    return "".join(parts) + text[at:]


def redact(docs: DataFrame, find: Finder, mark: str) -> DataFrame:
    """Documents with everything that ``find`` finds in ``text`` replaced by ``mark``.

    All rows and columns stay; ``n_chars``, where present, is counted anew for texts
    that changed. Null texts stay null.
    """
    ship_package(docs.sparkSession)
    names = docs.columns
    text_at = names.index("text")
    count_at = names.index("n_chars") if "n_chars" in names else None

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            before = columns[text_at].to_pylist()
            after = [text and without_spans(text, find(text), mark) for text in before]
            columns[text_at] = pa.array(after, batch.schema.field(text_at).type)
            if count_at is not None:
                counts = columns[count_at].to_pylist()
                columns[count_at] = pa.array([n if a == b else len(a) for n, a, b in zip(counts, after, before)],
                                             batch.schema.field(count_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)
