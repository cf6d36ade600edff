"""Benchmark decontamination: find test-set passages in training documents and drop what leaks them.

Every window of 13 consecutive words of a benchmark item goes into a broadcast hash
set; documents are scanned window by window against it, and each hit is verified
word by word. The set is broadcast in slices of bounded size, one scan for each. A
scan's rows are written before the next slice is broadcast, so memory holds one
slice at a time and a benchmark of any size fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dustline.session import ship_package

WINDOW = 13
#: Bytes of benchmark text whose windows are broadcast at once; a longer benchmark takes several scans.
SLICE_BYTES = 32_000_000
#: In UTF-8: A-Z to lower case, digits, letters and all bytes over 127 stay, anything else parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Normalised words of a UTF-8 text; null has none."""
    return (text or b"").translate(WORD_BYTES).split()


class WindowSet:
    """Hash set of all windows of some benchmark items, with the words that verify a hit.

    Per window it holds a 64-bit hash and a position in the items' words, so its
    size follows the benchmark's text.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.factors = np.random.default_rng(7).integers(1, 2**63, window, dtype=np.uint64) | np.uint64(1)
        self.names = [name for name, _ in items]
        words = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)] for _, text in items]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.words = np.array([i for w in words for i in w], dtype=np.uint64)
        self.item_at = np.repeat(np.arange(len(items)), lengths)
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(self.words))
        for size in sorted({min(window, n) for n in lengths.tolist() if n}):
            whole = lengths[self.item_at] >= size if size == window else lengths[self.item_at] == size
            starts = np.flatnonzero(whole & (left >= size))
            hashes = self._hashes(self.words, starts, size)
            order = np.argsort(hashes, kind="stable")
            self.tables[size] = hashes[order], starts[order]

    def _hashes(self, words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(len(starts), dtype=np.uint64)
        for i in range(size):
            out += words[starts + i] * self.factors[i]
        return out

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word spans (start, end) of verified windows, and the items they come from."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), dtype=np.uint64, count=len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        spans, items = [], set()
        for size, (hashes, origins) in self.tables.items():
            if len(ids) < size:
                continue
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            found = self._hashes(ids, starts, size)
            first, last = np.searchsorted(hashes, found), np.searchsorted(hashes, found, side="right")
            for at in np.flatnonzero(last > first).tolist():
                start, same = int(starts[at]), origins[first[at] : last[at]]
                same = same[(self.words[same[:, None] + np.arange(size)] == ids[start : start + size]).all(axis=1)]
                if len(same):
                    spans.append((start, start + size))
                    items.update(np.unique(self.item_at[same]).tolist())
        return spans, {self.names[i] for i in items}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _slices(benchmark: DataFrame, slice_bytes: int) -> Iterator[tuple[list[tuple[str | None, bytes]], bool]]:
    """The benchmark's items in parts of about ``slice_bytes``, and whether a part is the last; the driver holds one."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"),
                             ).where("length(text) > 0")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // slice_bytes + 1
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else items
        yield [(r["item"], bytes(r["text"])) for r in own.collect()], part == parts - 1


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            slice_bytes: int = SLICE_BYTES, keep_text: bool = True) -> DataFrame:
    """Documents with three more columns: n_words, hit_spans and hit_items.

    ``hit_spans`` are the word ranges covered by windows of the benchmark, joined
    where they touch; ``hit_items`` the ids (as strings, sorted) of the items they
    come from. An item shorter than the window counts as one window; one without
    words has none. Null texts have no words and no hits; items without an id mark
    words but are not listed. Repeated document rows stay repeated; repeated items
    count once. Columns that had these names are replaced. ``keep_text=False``
    returns null texts, for reports that don't need them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = docs.drop("n_words", "hit_spans", "hit_items").withColumns({
        "n_words": F.lit(0).cast("bigint"),
        "hit_spans": F.array().cast("array<struct<start: bigint, end: bigint>>"),
        "hit_items": F.array().cast("array<string>")})
    for items, last in _slices(benchmark, slice_bytes):
        windows = spark.sparkContext.broadcast(WindowSet(items, window))
        found = found.mapInArrow(_scan(windows, keep_text or not last), _nullable(found.schema))
        if not last:
            found = found.checkpoint()
            windows.unpersist()
    return found


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema])


def _scan(windows, keep_text: bool):
    """One pass over documents that adds one slice's hits."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = windows.value.find
        for batch in batches:
            text_at, names = batch.schema.get_field_index("text"), batch.schema.names
            counts, all_spans, all_items = [], [], []
            for text, spans, items in zip(batch.column(text_at).cast(pa.binary()), *batch.columns[-2:]):
                words = words_of(text.as_py())
                new_spans, new_items = find(words)
                before = [(s["start"], s["end"]) for s in spans.as_py()] if len(spans) else []
                counts.append(len(words))
                all_spans.append([{"start": s, "end": e} for s, e in _merged(before + new_spans)])
                all_items.append(sorted({*items.as_py(), *new_items} - {None}))
            columns = batch.columns[:-3]
            if not keep_text:
                columns[text_at] = pa.nulls(len(batch), columns[text_at].type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(all_spans, pa.list_(span)),
                 pa.array(all_items, pa.list_(pa.string()))], names=names)

    return scan


N_HIT = "aggregate(hit_spans, 0L, (n, s) -> n + s.end - s.start)"
#: At least a twentieth of a document's words is benchmark text.
CONTAMINATED = f"{N_HIT} > 0 AND 20 * {N_HIT} >= n_words"


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found, a digest of their ids, and whether it is contaminated."""
    return find_benchmark_passages(docs.select("doc_id", "text"), benchmark, keep_text=False).select(
        "doc_id", "n_words", F.expr(N_HIT).alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without the contaminated ones, without a shuffle; the columns stay as they are.

    Meanwhile all columns but the text have other names, so none can clash with the scan's.
    """
    names = ["text" if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)]
    return find_benchmark_passages(docs.toDF(*names), benchmark).where(f"NOT ({CONTAMINATED})").select(
        *[F.col(own).alias(name) for own, name in zip(names, docs.columns)])
