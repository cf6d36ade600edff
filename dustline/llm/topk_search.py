"""Exact top-k search by inner product with Fagin's threshold algorithm.

A block of vectors keeps one list for each dimension, sorted by that component. A
query reads the lists from the end that raises its score, in growing steps, and
scores every vector it meets in full. No unseen vector can score more than the sum
of what the lists hold at the depth reached; once the kth best score is above that
bound, the search ends. Blocks are searched apart and their results merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dustline.session import new_run_dir, ship_package

#: Vectors in a block, and queries that are broadcast at once.
BLOCK_ROWS = 20_000
QUERY_ROWS = 100_000
#: Up to this size, sums of products are exact in double precision.
EXACT = 2**53


def integer_vectors(embeddings: DataFrame, scale: int = 256, others: Sequence[str] = ()) -> DataFrame:
    """(vec_id, ``others``, vector) with components floor(scale * x).

    Rows without an id or a vector, and vectors with a null, NaN or infinite
    component or none at all, take no part.
    """
    usable = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    return embeddings.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(usable).select(
        "vec_id", *others, F.expr(f"transform(embedding, x -> CAST(floor({scale} * CAST(x AS DOUBLE)) AS BIGINT))").alias("vector"))


class SortedLists:
    """A block of vectors of one length with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def search(self, query: np.ndarray, own_id: int, k: int, first_depth: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but those with ``own_id``, ties to the smaller id."""
        size, used = len(self.ids), np.flatnonzero(query)
        weights, up = query[used], query[used] > 0
        seen = np.zeros(size, dtype=bool)
        best, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=self.vectors.dtype)
        start, depth = 0, min(size, first_depth)
        while True:
            met = np.zeros(size, dtype=bool)
            met[self.order[start:depth, used[~up]]] = True
            met[self.order[size - depth : size - start, used[up]]] = True
            if not len(used):
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            new = new[self.ids[new] != own_id]
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(best) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                kept = np.flatnonzero(scores >= least)
                kept = kept[np.lexsort((best[kept], -scores[kept]))][:k]
                best, scores = best[kept], scores[kept]
            if depth == size or seen.all():
                break
            at_depth = np.where(up, self.sorted[size - depth, used], self.sorted[depth - 1, used])
            if len(best) == k and scores.min(initial=np.inf) > (weights * at_depth).sum():
                break
            start, depth = depth, min(size, depth * 4)
        ranked = np.lexsort((best, -scores))
        return self.ids[best[ranked]], scores[ranked]


def _by_length(rows: Iterator[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by vector length; as doubles where all inner products stay exact, which are faster."""
    groups: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))
    for vec_id, vector in rows:
        ids, vectors = groups[len(vector)]
        ids.append(vec_id)
        vectors.append(vector)
    return {n: (np.array(ids, dtype=np.int64), np.array(vectors, dtype=np.int64)) for n, (ids, vectors) in groups.items()}


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: (query_id, rank, vec_id, score).

    Both tables are (vec_id, vector) with integer components. Vectors with the
    query's own id are no candidates; vectors of another length neither. Equal
    scores rank by ``vec_id``; with fewer candidates than ``k``, all are returned.
    Queries are broadcast in parts of about ``query_rows``, each searched against all
    vectors and written before the next is sent out; repeated query rows count once,
    repeated vectors each. Empty tables give an empty result.
    """
    ship_package(vectors.sparkSession)
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "top-k")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    queries = queries.select("vec_id", "vector").distinct()
    parts = queries.count() // query_rows + 1
    for part in range(parts):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)
        asked = spark.sparkContext.broadcast(_by_length((r[0], r[1]) for r in own.toLocalIterator()))
        hits = vectors.select("vec_id", "vector").mapInArrow(
            _search_blocks(asked, k), "query_id bigint, vec_id bigint, score bigint")
        hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).write.parquet(f"{folder}/part={part}")
        asked.unpersist()
    return spark.read.parquet(folder).select("query_id", "rank", "vec_id", "score")


def _search_blocks(asked, k: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, list[int]]]]:
        rows: list[tuple[int, list[int]]] = []
        for batch in batches:
            rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            while len(rows) >= BLOCK_ROWS:
                yield rows[:BLOCK_ROWS]
                rows = rows[BLOCK_ROWS:]
        if rows:
            yield rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            for length, (ids, vectors) in _by_length(iter(rows)).items():
                query_ids, queries = asked.value.get(length, (np.empty(0, np.int64), np.empty((0, length), np.int64)))
                if not len(query_ids):
                    continue
                largest = int(np.abs(vectors).max()) * int(np.abs(queries).max()) * length
                kind = np.float64 if largest < EXACT else np.int64
                lists, out = SortedLists(ids, vectors.astype(kind)), []
                for query_id, query in zip(query_ids.tolist(), queries.astype(kind)):
                    best, scores = lists.search(query, query_id, k)
                    out.append((np.full(len(best), query_id), best, scores.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])

    return search
