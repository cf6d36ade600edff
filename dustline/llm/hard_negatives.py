"""Hard negatives: for anchors and their positives, the best-scoring vectors of other labels just below them.

Anchors are grouped by direction. No vector can score more with an anchor than its
length allows at the angle between the vector and the group's centre, less the
group's own width. Each block of vectors is sorted by that bound once for a group,
and all anchors of the group walk down the same list, scoring what they meet, until
the bound proves that nothing better is left. Blocks are searched apart and their
results merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dustline.llm.topk_search import BLOCK_ROWS, EXACT
from dustline.session import new_run_dir, ship_package

#: Anchors that are searched for at once; each part's results are written before the next one is sent out.
ANCHOR_ROWS = 20_000
#: Anchors in a group, on average.
GROUP_ANCHORS = 50
#: Negatives score at least so many hundredths of the positive's score.
MARGIN = 80


class AnchorGroup:
    """Anchors of similar direction: their rows in the part's arrays, the centre, and the widest angle to it."""

    def __init__(self, rows: np.ndarray, directions: np.ndarray):
        self.rows = rows
        centre = directions[rows].sum(axis=0)
        norm = np.linalg.norm(centre)
        self.centre = centre / norm if norm > 0 else centre
        self.width = float(np.arccos(np.clip(directions[rows] @ self.centre, -1, 1)).max()) if norm > 0 else np.pi


def grouped(vectors: np.ndarray, size: int = GROUP_ANCHORS, rounds: int = 5) -> list[AnchorGroup]:
    """Groups of similar direction by a few rounds of spherical k-means."""
    floats = vectors.astype(np.float64)
    directions = floats / np.maximum(np.linalg.norm(floats, axis=1, keepdims=True), 1e-300)
    k = -(-len(directions) // size)
    centres = directions[np.random.default_rng(11).permutation(len(directions))[:k]]
    for _ in range(rounds):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    nearest = (directions @ centres.T).argmax(axis=1)
    return [AnchorGroup(np.flatnonzero(nearest == i), directions) for i in range(k) if (nearest == i).any()]


class SharedList:
    """A block of vectors in the order of their bound for one group of anchors."""

    def __init__(self, group: AnchorGroup, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        angles = np.arccos(np.clip(vectors @ group.centre / np.maximum(norms, 1e-300), -1, 1))
        bounds = norms * np.cos(np.maximum(0.0, angles - group.width - 1e-6))
        order = np.argsort(-bounds, kind="stable")
        self.ids, self.labels, self.vectors, self.bounds = ids[order], labels[order], vectors[order], bounds[order]

    def walk(self, anchor: np.ndarray, first: int = 256) -> Iterator[tuple[slice, np.ndarray, float]]:
        """Growing stretches of the list with their scores, and a score that nothing after them can exceed."""
        norm, start, size = float(np.linalg.norm(anchor.astype(np.float64))), 0, first
        while start < len(self.ids):
            part = slice(start, min(start + size, len(self.ids)))
            rest = self.bounds[part.stop] * norm if part.stop < len(self.ids) else -np.inf
            yield part, self.vectors[part] @ anchor, rest + 1e-9 * abs(rest) + 1e-3 if np.isfinite(rest) else rest
            start, size = part.stop, size * 4


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their ids, ties to the smaller id."""
    if len(ids) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def best_positives(shared: SharedList, anchor: np.ndarray, own_id: int, label, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors that have the anchor's label, but not its id."""
    ids, scores = np.empty(0, np.int64), np.empty(0, shared.vectors.dtype)
    for part, met, rest in shared.walk(anchor):
        mine = (shared.labels[part] == label) & (shared.ids[part] != own_id)
        ids, scores = _best(np.concatenate([ids, shared.ids[part][mine]]), np.concatenate([scores, met[mine]]), k)
        if len(ids) == k and scores[-1] > rest:
            break
    return ids, scores


def best_negatives(shared: SharedList, anchor: np.ndarray, label, positives: list[int], k: int,
                   margin: int = MARGIN) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive's score, ids and scores of the k best vectors of other labels between margin and score."""
    found = [(np.empty(0, np.int64), np.empty(0, shared.vectors.dtype)) for _ in positives]
    open_ = set(range(len(positives)))
    for part, met, rest in shared.walk(anchor):
        other = shared.labels[part] != label
        ids, scores = shared.ids[part][other], met[other]
        for i in list(open_):
            inside = (scores <= positives[i]) & (100 * scores >= margin * positives[i])
            found[i] = _best(np.concatenate([found[i][0], ids[inside]]), np.concatenate([found[i][1], scores[inside]]), k)
            if 100 * rest < margin * positives[i] or len(found[i][0]) == k and found[i][1][-1] > rest:
                open_.discard(i)
        if not open_:
            break
    return found


def _arrays(rows: list[tuple]) -> dict[int, tuple[np.ndarray, ...]]:
    """Columns of (id, label, vector, ...) rows as arrays, by vector length."""
    by_length: dict[int, list[tuple]] = {}
    for row in rows:
        by_length.setdefault(len(row[2]), []).append(row)
    return {n: (np.array([r[0] for r in some], np.int64), np.array([r[1] for r in some], np.int64),
                np.array([r[2] for r in some], np.int64), [r[3:] for r in some]) for n, some in by_length.items()}


def _search(asked, answer, names: list[str]):
    """A task's search: ``answer`` gives the result rows of one anchor in a shared list."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        rows: list[tuple] = []
        for batch in batches:
            rows += zip(*(column.to_pylist() for column in batch.columns))
            while len(rows) >= BLOCK_ROWS:
                yield rows[:BLOCK_ROWS]
                rows = rows[BLOCK_ROWS:]
        if rows:
            yield rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            for length, (ids, labels, vectors, _) in _arrays(rows).items():
                if length not in asked.value:
                    continue
                (anchor_ids, anchor_labels, anchors, others), groups = asked.value[length]
                largest = int(np.abs(vectors).max()) * int(np.abs(anchors).max()) * length
                kind = np.float64 if 100 * largest < EXACT else np.int64
                out = []
                for group in groups:
                    shared = SharedList(group, ids, labels, vectors.astype(kind))
                    for i in group.rows.tolist():
                        out += answer(shared, anchors[i].astype(kind), int(anchor_ids[i]), int(anchor_labels[i]), *others[i])
                columns = list(zip(*out)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return search


def _in_parts(anchors: DataFrame, vectors: DataFrame, answer, names: list[str], merge, anchor_rows: int) -> DataFrame:
    """Search all vectors for the anchors, a bounded part of them at a time; each part's merged results are written."""
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    parts = anchors.count() // anchor_rows + 1
    schema = ", ".join(f"{name} bigint" for name in names)
    for part in range(parts):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).collect()
        by_length = {n: (arrays, grouped(arrays[2])) for n, arrays in _arrays([tuple(r) for r in rows]).items()}
        asked = spark.sparkContext.broadcast(by_length)
        merge(vectors.mapInArrow(_search(asked, answer, names), schema)).write.parquet(f"{folder}/part={part}")
        asked.unpersist()
    return spark.read.parquet(folder).drop("part")


def _first(keys: list[str], score: str, other: str, k: int):
    """Merges the blocks' results: the k best rows for each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5,
                   anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Both tables are (vec_id, label, vector) with integer components. Scores are inner
    products with the anchor, ties to the smaller id; rows without a label take no part. An anchor's positives are its
    best vectors of the same label; a pair's negatives are the best of other labels
    that score between 80 hundredths of the positive's score and that score. With
    fewer, all are returned, and pairs without any have no row. Vectors with the
    anchor's own id are no positives, and vectors of another length no candidates.
    Repeated anchors count once, repeated vectors each; empty tables give an empty result.
    """
    ship_package(vectors.sparkSession)
    anchors = anchors.select("vec_id", "label", "vector").where("label IS NOT NULL").distinct()
    vectors = vectors.select("vec_id", "label", "vector").where("label IS NOT NULL")

    def closest(shared, anchor, own_id, label):
        return [(own_id, int(i), int(score)) for i, score in zip(*best_positives(shared, anchor, own_id, label, positives))]

    found = _in_parts(anchors, vectors, closest, ["vec_id", "positive_id", "score"],
                      _first(["vec_id"], "score", "positive_id", positives), anchor_rows)
    lists = found.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("best"))
    asked = anchors.join(lists, "vec_id").select("vec_id", "label", "vector", "best.positive_id", "best.score", "best.rank")

    def below(shared, anchor, own_id, label, ids, scores, ranks):
        hits = best_negatives(shared, anchor, label, scores, negatives)
        return [(own_id, positive, place, score, int(i), int(n))
                for positive, place, score, (others, theirs) in zip(ids, ranks, scores, hits) for i, n in zip(others, theirs)]

    names = ["anchor_id", "positive_id", "place", "positive_score", "negative_id", "negative_score"]
    return _in_parts(asked, vectors, below, names, _first(["anchor_id", "place"], "negative_score", "negative_id", negatives),
                     anchor_rows).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
