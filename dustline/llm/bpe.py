"""Byte-level BPE with the tiktoken library and a local rank file: whole texts to token ids and back.

The rank file is read once on the driver and broadcast (under a megabyte for 50,000
ranks), so executors need no copy of it. Long texts are cut where a non-space
character meets white space: no match of the split pattern spans such a place, so
the pieces give the same ids as the whole text while one call stays small. Long runs
of white space would overflow the library's pattern matcher; all of such a run but
its last character is one match of the pattern, so it is merged without the matcher.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dustline.session import ship_package

#: How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])")
#: White space of Unicode, which is what \s in the split pattern means, in runs that are encoded by themselves.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
PIECE_CHARS = 100_000


@lru_cache(maxsize=2)
def encoding_of(ranks: bytes, pattern: str):
    """The tiktoken encoding of a rank file's content; kept per Python worker."""
    import tiktoken

    mergeable = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("rank-file", pat_str=pattern, mergeable_ranks=mergeable, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Consecutive parts of ``text`` of about ``size`` characters, cut only at safe boundaries."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoder, text: str) -> bytes:
    """Token ids of a whole text as little-endian unsigned 32-bit integers."""
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encoder.encode_ordinary(piece) for piece in safe_pieces(text[start : run.start()])]
        ids.append(encoder._encode_single_piece(text[run.start() : end].encode()))
        start = end
    ids += [encoder.encode_ordinary(piece) for piece in safe_pieces(text[start:])]
    return b"".join(np.array(some, dtype="<u4").tobytes() for some in ids)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: (``id_column``, n_tokens, token_ids).

    ``token_ids`` is binary: little-endian unsigned 32-bit integers. A null text
    counts as empty and has no tokens. Strings that look like special tokens are
    ordinary text. Repeated rows stay repeated; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(_read(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding_of(ranks.value, pattern)
        for batch in batches:
            counts, packed = [], []
            for text in batch.column(1):
                ids = encode_text(encoder, text.as_py() or "")
                counts.append(len(ids) // 4)
                packed.append(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                names=[id_column, "n_tokens", "token_ids"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        encode, f"`{id_column}` {kind}, n_tokens bigint, token_ids binary")


def decode_tokens(tokens: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encode_texts``' rows with ``decoded``: the exact bytes its ids stand for.

    Bytes, not text: ids may be cut inside a character, and joining the bytes of
    several rows restores it.
    """
    spark = tokens.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(_read(rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding_of(ranks.value, pattern)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("token_ids"))
            texts = [encoder.decode_bytes(np.frombuffer(x.as_py() or b"", dtype="<u4").tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{fields}, decoded binary")


def tokens_with_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: its token ids, and SHA-256 digests of the ids and of the text decoded from them.

    Encodes and decodes in one step, so that a core runs one Python worker and the
    decoded texts stay there. Null texts and repeated rows are as in ``encode_texts``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(_read(rank_file))

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding_of(ranks.value, SPLIT_PATTERN)
        for batch in batches:
            packed = [encode_text(encoder, text.as_py() or "") for text in batch.column(1)]
            decoded = (encoder.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist()) for ids in packed)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(ids) // 4 for ids in packed], pa.int64()), pa.array(packed, pa.binary()),
                 pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()),
                 pa.array([hashlib.sha256(text).hexdigest() for text in decoded], pa.string())],
                names=["doc_id", "n_tokens", "token_ids", "ids_sha256", "decoded_sha256"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        round_trip, f"doc_id {kind}, n_tokens bigint, token_ids binary, ids_sha256 string, decoded_sha256 string")
