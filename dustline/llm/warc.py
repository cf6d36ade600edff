"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, in the order of their
reversed-host URL keys. The index of an archive holds one line for each capture, in
blocks that are compressed apart; a sparse directory keeps every block's first key.
A lookup searches the directory, reads one index block by range, and then the
records themselves. Captures with equal payloads are stored once and revisited.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.session import new_run_dir, ship_package
from dustline.sources.storage import open_store

BLOCK_CAPTURES = 500
#: Payloads from this many bytes on are stored once; smaller ones with every capture.
REVISIT_BYTES = 0
URL_PARTS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)(.*)$"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIRECTORY_FIELDS = ("archive string, captures bigint, blocks array<struct<first_key: string, offset: bigint, "
                    "length: bigint>>, last_key string")


def url_key(url: Column) -> Column:
    """Reversed-host key of a URL, such as ``com,example,www)/path``: pages of a site and its parts sort together."""
    host, rest = F.lower(F.regexp_extract(url, URL_PARTS, 1)), F.regexp_extract(url, URL_PARTS, 2)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.when(host != "", key).otherwise(F.coalesce(url, F.lit("")))


def _key_of(url: str) -> str:
    match = re.match(URL_PARTS, url)
    return ",".join(reversed(match[1].lower().split("."))) + ")" + match[2] if match and match[1] else url


def _member(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return pack.compress(head) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def _record(page: dict, date: str, refers_to: int | None = None) -> bytes:
    """A response with the page's payload, or a revisit that names the capture which holds it."""
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
               "WARC-Target-URI": re.sub(r"[\x00-\x20]", "", page["url"] or "about:blank"),
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
               "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n"
    if refers_to is None:
        return _member(headers, http.encode() + page["payload"])
    headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return _member(headers, http.encode())


class ArchiveWriter:
    """Writes one archive and its index; captures must come in the order of their keys."""

    def __init__(self, archive, index, date: str):
        self.archive, self.index, self.date = archive, index, date
        self.offset = self.index_offset = self.captures = 0
        self.lines: list[str] = []
        self.blocks: list[dict] = []
        self.first_key = self.last_key = ""
        info = _member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
        self._write(info)

    def _write(self, data: bytes) -> None:
        self.archive.write(data)
        self.offset += len(data)

    def add(self, page: dict) -> None:
        record = page["record"] or _record(page, self.date, page["refers_to"])
        if not self.lines:
            self.first_key = page["key"]
        self.lines.append(json.dumps([page["key"], self.offset, len(record)]))
        self.last_key = page["key"]
        self._write(record)
        self.captures += 1
        if len(self.lines) == BLOCK_CAPTURES:
            self.end_block()

    def end_block(self) -> None:
        if self.lines:
            data = zlib.compress("\n".join(self.lines).encode())
            self.index.write(data)
            self.blocks.append({"first_key": self.first_key, "offset": self.index_offset, "length": len(data)})
            self.index_offset += len(data)
            self.lines = []


def write_archives(pages: DataFrame, root: str, captured_at: datetime, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write every page's html as a WARC record under ``root``; returns the written directory of the index.

    Among captures whose payloads are equal and hold at least ``revisit_bytes``, the
    one with the smallest ``page_id`` is stored and the others refer to it; rows that
    repeat that id are stored again, and rows without an id refer to it too. A null
    html is an empty payload, a null url is written as about:blank. Records are
    packed where the pages are read, so that only compressed text is shuffled.
    Archives are named by their task; only those of tasks that Spark commits are
    listed.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                            F.octet_length(payload).cast("bigint").alias("n_bytes"), url_key(F.col("url")).alias("key"))
    repeated = captures.where(F.col("n_bytes") >= revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [_record(page, date) for start in range(0, len(batch), 100)
                       for page in batch.slice(start, 100).to_pylist()]
            yield batch.drop_columns(["payload"]).append_column("record", pa.array(records, pa.binary()))

    kind = pages.select("page_id").schema[0].dataType.simpleString()
    packed = captures.select("page_id", "url", "digest", "n_bytes", "key", "payload").mapInArrow(
        pack, f"page_id {kind}, url string, digest string, n_bytes bigint, key string, record binary")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    placed = packed.join(repeated, "digest", "left").select(
        "page_id", "url", "digest", "n_bytes", "key", refers.alias("refers_to"),
        F.when(refers.isNull(), F.col("record")).alias("record"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(f"{root}/archives")
        store.create_dir(folder, recursive=True)
        name = uuid.uuid4().hex
        with store.open_output_stream(f"{folder}/{name}.warc.gz", compression=None) as archive, \
                store.open_output_stream(f"{folder}/{name}.index", compression=None) as index:
            writer = ArchiveWriter(archive, index, date)
            for batch in batches:
                for start in range(0, len(batch), 100):
                    for page in batch.slice(start, 100).to_pylist():
                        writer.add(page)
            writer.end_block()
        block = pa.struct([("first_key", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([writer.captures], pa.int64()), pa.array([writer.blocks], pa.list_(block)),
             pa.array([writer.last_key])], names=["archive", "captures", "blocks", "last_key"])

    placed.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(
        write, DIRECTORY_FIELDS).write.parquet(f"{root}/directory")
    return spark.read.schema(DIRECTORY_FIELDS).parquet(f"{root}/directory")


def parse_record(member: bytes) -> dict:
    """Headers and payload of a record; a payload that differs from its digest is an error."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")

    def page_of(name: str) -> int | None:
        number = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    return {"page_id": page_of("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "payload_bytes": length,
            "payload_digest": digest, "record_type": headers["WARC-Type"], "refers_to": page_of("WARC-Refers-To"),
            "payload": None if revisit else payload}


def _blocks_with(blocks: list[dict], last_key: str, keys: list[str] | None) -> list[dict]:
    """Blocks that may hold one of the sorted ``keys``, by binary search over their first keys; all for None."""
    if keys is None:
        return blocks
    first = [b["first_key"] for b in blocks]
    own = keys[bisect_left(keys, first[0]) : bisect_right(keys, last_key)] if blocks else []
    found = {i for key in own for i in range(max(0, bisect_left(first, key) - 1), bisect_right(first, key))}
    return [blocks[i] for i in sorted(found)]


def read_archives(spark: SparkSession, root: str, urls: Sequence[str] | None = None,
                  with_payload: bool = True) -> DataFrame:
    """Captures of the archives under ``root``, read through their index.

    With ``urls``, a list the caller keeps short, only index blocks that may hold
    them and only their records are read; otherwise all. Returns (page_id, url,
    payload_bytes, payload_digest, record_type, refers_to, payload); revisits have no
    payload of their own, and length and digest of the one they refer to.
    """
    ship_package(spark)
    directory = spark.read.schema(DIRECTORY_FIELDS).parquet(f"{root}/directory")
    keys = None if urls is None else sorted({_key_of(url) for url in urls})
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(f"{root}/archives")
        for entry in (row for batch in batches for row in batch.to_pylist()):
            wanted = _blocks_with(entry["blocks"], entry["last_key"], keys)
            if not wanted:
                continue
            with store.open_input_file(f"{folder}/{entry['archive']}.index") as index, \
                    store.open_input_file(f"{folder}/{entry['archive']}.warc.gz") as archive:
                for block in wanted:
                    index.seek(block["offset"])
                    lines = zlib.decompress(index.read(block["length"])).decode().split("\n")
                    records = []
                    for key, offset, length in map(json.loads, lines):
                        if keys is None or keys[bisect_left(keys, key) : bisect_right(keys, key)]:
                            archive.seek(offset)
                            record = parse_record(archive.read(length))
                            records.append(record if with_payload else record | {"payload": None})
                    yield pa.RecordBatch.from_pylist(records, schema=schema)

    return directory.repartition(max(1, directory.count())).mapInArrow(
        read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, payload binary")


def archive_report(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Archive all pages and read them back: each capture's payload length, digest, record type and what it refers to."""
    root = new_run_dir(pages.sparkSession, "archives")
    write_archives(pages, root, captured_at)
    return read_archives(pages.sparkSession, root, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
