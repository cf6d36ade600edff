"""Near-duplicate groups: MinHash bands find candidates, sequential Bayesian tests prune them, full sets confirm.

Documents with equal shingle sets are one node from the start. Nodes that share a
band of their signatures meet in a bucket. A first round links each bucket's nodes
to the bucket's smallest one, which joins most of a group at the cost of one test
a node. A second round finds what links remain: only buckets that still hold nodes
of different groups, their smallest one aside, are open; within nodes that a chain
of open buckets connects, those outside the largest group so far are tested against
the others that they share a bucket with, in blocks of bounded size. No pairs are
written, only links that hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.llm.components import connected_components
from dustline.llm.shingles import MinHasher, shingle_set
from dustline.session import settle, ship_package

#: Similar from this share of common shingles on, in hundredths.
SIMILAR = 80
SHINGLE_WORDS = 4
#: 45 bands of 6 minima: documents at the limit miss all bands with a probability of about one in a million.
BANDS, ROWS = 45, 6
#: Values of two signatures that are compared before each test.
BATCH = 45
#: Pairs are given up once the posterior probability of being similar is below this.
MISS = 1e-8
#: Bytes of shingle sets and signatures on either side of a block.
BLOCK_BYTES = 16_000_000
#: Keys that the rows of one area are dealt over, so that no task has to take a large area whole.
SALTS = 32


@lru_cache(maxsize=8)
def least_matches(similar: int, miss: float, total: int = BANDS * ROWS, batch: int = BATCH) -> dict[int, int]:
    """Matches that a pair needs after each batch to stay in.

    With a uniform prior and ``m`` matches of ``n``, the probability that the
    similarity is at least ``t`` equals that of at most ``m`` successes in ``n + 1``
    trials of chance ``t``.
    """
    t, needed = similar / 100, {}
    for n in range(batch, total + 1, batch):
        tail = 0.0
        for m in range(n + 2):
            tail += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if tail >= miss:
                needed[n] = m
                break
    return needed


def signature_profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, band_keys) of every text; a text without words has no key and no bands."""
    ship_package(docs.sparkSession)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hasher = MinHasher(BANDS, ROWS)
        for batch in batches:
            counts, keys, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), SHINGLE_WORDS)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(hasher.band_keys(hasher.signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "band_keys"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        profile, "doc_id bigint, n_shingles bigint, set_key binary, band_keys array<bigint>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents whose ids ``wanted`` lists."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), SHINGLE_WORDS).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.join(wanted, "doc_id", "left_semi").mapInArrow(build, "doc_id bigint, shingles binary")


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())


def links_in_block(ids: list[int], groups: list[int], asks: list[bool], sets: list[np.ndarray],
                   similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Links between rows that ask and others in a common bucket, leaving out those inside what is already one group."""
    hasher, needed = MinHasher(BANDS, ROWS), least_matches(similar, MISS)
    signatures = np.stack([hasher.signature(s) for s in sets])
    buckets = hasher.band_keys(signatures)
    sizes = np.array([len(s) for s in sets])
    group = np.unique(np.array(groups), return_inverse=True)[1]
    asking = np.array(asks)
    others, links = np.flatnonzero(~asking), []
    order = np.argsort(buckets[others], axis=None, kind="stable")
    keys, members = buckets[others].ravel()[order], others[order // BANDS]
    for row in np.flatnonzero(asking).tolist():
        met = np.zeros(len(ids), dtype=bool)
        for first, last in zip(np.searchsorted(keys, buckets[row]), np.searchsorted(keys, buckets[row], side="right")):
            met[members[first:last]] = True
        left = np.flatnonzero(met & (group != group[row]))
        left = left[100 * np.minimum(sizes[left], sizes[row]) >= similar * np.maximum(sizes[left], sizes[row])]
        matches = np.zeros(len(left), dtype=np.int64)
        for n, least in needed.items():
            matches += (signatures[left, n - BATCH : n] == signatures[row, n - BATCH : n]).sum(axis=1)
            left, matches = left[matches >= least], matches[matches >= least]
        for other in left[np.argsort(-matches, kind="stable")].tolist():
            if group[other] != group[row]:
                common = _common(sets[row], sets[other])
                if 100 * common >= similar * (sizes[row] + sizes[other] - common):
                    links.append((ids[row], ids[other]))
                    group[group == group[other]] = group[row]
    return links


def _parts(bytes_: str) -> Column:
    return F.ceil(F.greatest(F.expr(bytes_), F.lit(1)) / BLOCK_BYTES)


def _with_areas(rows: DataFrame, areas: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their area, for tables that have one row for each area."""
    salted = areas.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.expr(f"INT(pmod(xxhash64(doc_id), {SALTS}))")).join(
        salted, ["area", "salt"], how).drop("salt")


def _linked(sides: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) found by testing the asking rows of each area against its other rows.

    ``sides`` is (area, doc_id, known, asks, ask_parts, other_parts): ``known`` numbers
    the group that a document is already in. Both sides of an area are dealt into
    parts, and each pair of parts is one block, so no task holds a whole area. Sets
    join last, when a row knows its blocks.
    """
    blocks = sides.withColumn("own", F.expr("pmod(xxhash64(doc_id), IF(asks, ask_parts, other_parts))")).withColumn(
        "across", F.explode(F.expr("sequence(0L, IF(asks, other_parts, ask_parts) - 1)"))).select(
        "area", F.expr("IF(asks, own, across)").alias("ask_part"), F.expr("IF(asks, across, own)").alias("other_part"),
        "doc_id", "known", "asks").join(sets.select("doc_id", "shingles"), "doc_id")

    def test(block: pa.Table) -> pa.Table:
        links = links_in_block(*(block.column(c).to_pylist() for c in ("doc_id", "known", "asks")),
                               [np.frombuffer(x.as_py(), dtype=np.uint64) for x in block.column("shingles")])
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return blocks.groupBy("area", "ask_part", "other_part").applyInArrow(test, "a bigint, b bigint")


def _open_buckets(met: DataFrame, joined: DataFrame) -> DataFrame:
    """Edges (a, b) that tie together the nodes of each bucket whose untested pairs may still hold a link.

    All nodes of a bucket were tested against its smallest one, which ``met`` leaves
    out. What remains to test are pairs of the others that are not in one group yet,
    so a bucket of two nodes, or of one group, is closed.
    """
    known = met.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("joined", "doc_id").alias("known"))
    still_open = known.groupBy("band").agg(F.min("doc_id").alias("a"), F.min("known").alias("least"),
                                           F.max("known").alias("most")).where("least < most").select("band", "a")
    return known.join(still_open, "band").select("a", F.col("doc_id").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's group: (doc_id, n_shingles, component_id, kept).

    Documents are linked if they share at least 80 of 100 of their distinct 4-word
    shingles together; ``component_id`` is the smallest id that links reach, and the
    document with that id is kept. Texts of fewer words are one shingle; null texts
    and those without words are linked with nothing. Rows that repeat an id are one
    document with all their links; rows without an id have no group and are kept.
    """
    profiles = settle(signature_profiles(docs))
    known = profiles.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    nodes = settle(known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                                F.first("band_keys").alias("band_keys")))
    members = nodes.select("doc_id", F.explode("band_keys").alias("band"))
    buckets = members.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("last > hub")
    met = settle(members.join(buckets.drop("last"), "band").where("doc_id > hub").select("band", "hub", "doc_id"))
    stars = settle(met.select("hub", "doc_id").distinct())
    wanted = stars.select("doc_id").union(stars.select("hub")).distinct()
    sets = settle(_shingle_sets(docs, wanted).withColumn("bytes", F.octet_length("shingles") + 4 * BANDS * ROWS))
    sizes = sets.select("doc_id", "bytes")

    around = stars.withColumnRenamed("hub", "area")
    large = around.join(sizes, "doc_id").groupBy("area").agg(_parts("sum(bytes)").alias("other_parts")).where("other_parts > 1")
    others = _with_areas(around, large, "left").withColumn("asks", F.lit(False))
    hubs = around.select("area").distinct().join(large, "area", "left").withColumn(
        "doc_id", F.col("area")).withColumn("asks", F.lit(True))
    first_links = settle(_linked(others.unionByName(hubs).select(
        "area", "doc_id", F.col("doc_id").alias("known"), "asks", F.lit(1).cast("bigint").alias("ask_parts"),
        F.coalesce("other_parts", F.lit(1).cast("bigint")).alias("other_parts")), sets))

    joined = settle(connected_components(first_links).withColumnRenamed("component", "joined"))
    areas = connected_components(_open_buckets(met, joined))
    placed = settle(areas.join(joined, "id", "left").select(
        F.col("component").alias("area"), F.col("id").alias("doc_id"), F.coalesce("joined", "id").alias("known")))
    groups = placed.join(sizes, "doc_id").groupBy("area", "known").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    open_areas = groups.groupBy("area").agg(
        F.max_by(F.struct("known", "bytes"), F.struct("n", "known")).alias("largest"), F.sum("bytes").alias("bytes"),
        F.count("*").alias("groups")).where("groups > 1").select(
        "area", F.col("largest.known").alias("largest"), _parts("bytes - largest.bytes").alias("ask_parts"),
        _parts("bytes").alias("other_parts"))
    apart = _with_areas(placed, open_areas)
    sides = apart.where("known != largest").withColumn("asks", F.lit(True)).unionByName(
        apart.withColumn("asks", F.lit(False))).drop("largest")
    last_links = _linked(sides, sets)

    first_groups = joined.select(F.col("id").alias("a"), F.col("joined").alias("b"))
    groups = connected_components(first_groups.unionByName(last_links)).withColumnRenamed("id", "doc_id")
    moved = nodes.join(groups, "doc_id", "left").select(
        "set_key", "copies", "doc_id", F.coalesce("component", "doc_id").alias("component")).where(
        "copies > 1 OR component != doc_id").select("set_key", "component")
    found = F.coalesce("component", "doc_id")
    return profiles.select("doc_id", "n_shingles", "set_key").join(moved, "set_key", "left").select(
        "doc_id", "n_shingles", found.alias("component_id"),
        F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Documents with one row of each group of near-duplicates, that with the smallest id; all columns stay.

    Id and text together make a row, so each text of a repeated id is judged by
    itself, and a row without an id is kept only if its group has none with one. Of
    rows with equal id and text, one stays.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    rows = settle(docs.groupBy(row.alias("row")).agg(F.min("doc_id").alias("id"), F.count("*").alias("n")))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "component_id").distinct()
    firsts = groups.join(rows, "row").groupBy("component_id").agg(
        F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first")).select("first.row")
    dropped = settle(rows.select("row").join(firsts, "row", "left_anti"))
    kept = docs.join(dropped, row == dropped["row"], "left_anti")
    repeated = rows.where("n > 1").select("row")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, row == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, row == repeated["row"], "left_anti").unionByName(again)
