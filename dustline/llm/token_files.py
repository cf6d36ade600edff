"""Token-id files: documents as independent zstandard frames with a trailing seek table.

A file holds its documents in ascending id order, one frame each: the ids as
little-endian unsigned 32-bit integers. Two skippable frames follow, which any
zstandard reader passes over: the documents' ids, and the seek table of the public
"seekable format" with each frame's compressed size, plain size and checksum. A
reader takes the tables from the end of the file and decompresses only the frames
it needs.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.llm.bpe import SPLIT_PATTERN
from dustline.session import new_run_dir, ship_package
from dustline.sources.storage import open_store

ID_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Set in the seek table's descriptor byte: entries have checksums.
CHECKSUMS = 0x80
#: Stands for a missing document id; documents without one come first.
NO_ID = -(2**63)
FILE_FIELDS = "path string, part int, n_docs bigint, n_tokens bigint"


class WordEncoder:
    """Encodes texts with a tokenizer file, keeping the ids of words already met.

    In byte-level BPE a space that follows a non-space character starts a new
    piece, so a text's words, each with the space before it, can be encoded apart.
    Texts with white space next to a space keep such runs whole. Files of another
    kind are encoded text by text.
    """

    KEPT_WORDS = 1_000_000
    JOINED_SPACE = regex.compile(r"\s (?:\s|\Z)")
    SINGLE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
    PIECE = regex.compile(SPLIT_PATTERN)

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        split = self.tokenizer.pre_tokenizer
        self.by_word = (self.tokenizer.normalizer is None and isinstance(self.tokenizer.model, models.BPE)
                        and isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex
                        and not split.add_prefix_space)
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        shifted = (b for b in range(256) if b not in plain)
        #: Printable characters that stand for bytes in the vocabulary: their own, or those from 256 on.
        self.letters = {b: b for b in plain} | {b: 256 + i for i, b in enumerate(shifted)}
        self.model = self.tokenizer.model
        encoder = self

        class Words(dict):
            def __missing__(self, word: str) -> bytes:
                if len(self) >= encoder.KEPT_WORDS:
                    self.clear()
                self[word] = ids = encoder._encode(" " + word)
                return ids

        self.words = Words()

    def _encode(self, text: str) -> bytes:
        ids = array("I")
        for piece in self.PIECE.findall(text):
            mapped = piece.encode().decode("latin-1").translate(self.letters)
            ids.extend([token.id for token in self.model.tokenize(mapped)])
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The whole text's ids as little-endian unsigned 32-bit integers, without special tokens."""
        if not self.by_word:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        split = self.SINGLE_SPACE.split(text) if self.JOINED_SPACE.search(text) else text.split(" ")
        return self._encode(split[0]) + b"".join(map(self.words.__getitem__, split[1:]))


_ENCODERS: dict[int, WordEncoder] = {}


def encoder_of(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer, so that later tasks find the words it has met."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


class FrameWriter:
    """Writes one token file to an open binary stream."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.compress = stream, zstandard.ZstdCompressor(level=1).compress
        self.doc_ids, self.entries = array("q"), array("I")

    def add(self, doc_id: int | None, ids: bytes) -> None:
        import xxhash

        frame = self.compress(ids)
        self.stream.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.extend((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def finish(self) -> None:
        ids, entries = self.doc_ids.tobytes(), self.entries.tobytes()
        self.stream.write(struct.pack("<II", ID_FRAME, len(ids)) + ids)
        self.stream.write(struct.pack("<II", SEEK_FRAME, len(entries) + 9) + entries)
        self.stream.write(struct.pack("<IBI", len(self.doc_ids), CHECKSUMS, SEEK_END))


class FrameReader:
    """Random access to a token file: reads the tables at its end, then only the frames asked for."""

    def __init__(self, file):
        import zstandard

        self.file, self.decompress = file, zstandard.ZstdDecompressor().decompress
        size = file.size()
        count, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEK_END:
            raise ValueError("the file has no seek table at its end")
        entries_at = size - 9 - 12 * count
        tables = self._read(entries_at - 8 - 8 * count, 20 * count + 8)
        self.doc_ids = np.frombuffer(tables[: 8 * count], dtype="<i8")
        self.entries = np.frombuffer(tables[8 * count + 8 :], dtype="<u4").reshape(count, 3)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])

    def _read(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def frame(self, at: int) -> bytes:
        """Ids of the document at position ``at``; a wrong checksum is an error."""
        import xxhash

        compressed, plain, checksum = self.entries[at].tolist()
        ids = self.decompress(self._read(int(self.offsets[at]), compressed), max_output_size=plain) if plain else b""
        if len(ids) != plain or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {at} is damaged")
        return ids


def write_token_files(docs: DataFrame, tokenizer_file: str, root: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text and write the ids under ``root``, in ascending ``doc_id`` order.

    Returns the written list of files: (path, part, n_docs, n_tokens), ``part``
    numbering them in document order. ``end_id`` ends every document. A null text
    counts as empty; documents without an id come first; rows that repeat an id are
    kept next to each other. Tasks give each file a name of its own and the list is
    committed by Spark, so a task that ran twice leaves a file that nothing lists.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(tokenizer.value).encode
        store, folder = open_store(f"{root}/files")
        store.create_dir(folder, recursive=True)
        path, tokens, writer = f"{uuid.uuid4().hex}.tok.zst", 0, None
        with store.open_output_stream(f"{folder}/{path}", compression=None) as stream:
            writer = FrameWriter(stream)
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = encode(text.as_py() or "") + end
                    writer.add(doc_id.as_py(), ids)
                    tokens += len(ids) // 4
            writer.finish()
        yield pa.RecordBatch.from_pydict({
            "path": [path], "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "n_docs": [len(writer.doc_ids)], "n_tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    ordered.mapInArrow(write, FILE_FIELDS).write.parquet(f"{root}/list")
    return spark.read.schema(FILE_FIELDS).parquet(f"{root}/list")


def read_token_files(spark: SparkSession, root: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Documents of the files under ``root``: (doc_id, start, n_tokens, token_ids).

    ``start`` counts the ids of all documents before. With ``doc_ids``, a list the
    caller keeps short, only those documents' frames are read and decompressed.
    """
    ship_package(spark)
    files = spark.read.schema(FILE_FIELDS).parquet(f"{root}/list")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start")).repartition(max(1, files.count()))
    wanted = None if doc_ids is None else sorted(set(doc_ids))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(f"{root}/files")
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{folder}/{path}") as file:
                    yield from _documents(FrameReader(file), start, wanted)

    return placed.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")


def _documents(reader: FrameReader, start: int, wanted: list[int] | None, chunk: int = 1000) -> Iterator[pa.RecordBatch]:
    counts = reader.entries[:, 1].astype(np.int64) // 4
    starts = start + np.cumsum(counts) - counts
    if wanted is None:
        frames = range(len(counts))
    else:
        ids = reader.doc_ids
        frames = [at for x in wanted for at in range(bisect_left(ids, x), bisect_right(ids, x))]
    for first in range(0, len(frames), chunk):
        own = frames[first : first + chunk]
        at = np.array(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(reader.doc_ids[at], pa.int64(), mask=reader.doc_ids[at] == NO_ID), pa.array(starts[at]),
             pa.array(counts[at]), pa.array([reader.frame(i) for i in own], pa.binary())],
            names=["doc_id", "start", "n_tokens", "token_ids"])


def token_file_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write all documents to token files, read the files back: each one's place, token count and CRC-32 of its ids."""
    spark = docs.sparkSession
    root = new_run_dir(spark, "token-files")
    write_token_files(docs, tokenizer_file, root)
    return read_token_files(spark, root).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
