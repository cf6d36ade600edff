"""Search, sharding, archives, token files, near-duplicates and quality over small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from dustline.llm import near_dup, quality, sharding, token_files, topk_search, warc
from dustline.llm.components import connected_components
from dustline.session import FREE_SHUFFLES, new_run_dir
from dustline.sources.tables import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id bigint, text string, shard string"


@pytest.mark.parametrize("length, query_rows", [(2, 100), (24, 3)])
def test_top_k_equals_scoring_everything(spark, length, query_rows):
    random_ = np.random.default_rng(length)
    rows = [(i, random_.normal(size=length).round(1).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [float("nan")] * length), (303, [None] * length), (304, [0.0] * length),
             (None, rows[1][1]), (305, [1.0])]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    queries = vectors.where("vec_id % 50 = 0 OR vec_id IN (304, 305)")
    ints = {r.vec_id: r.vector for r in vectors.collect()}
    want = set()
    for q in (r.vec_id for r in queries.collect()):
        scored = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items()
                        if i != q and len(v) == len(ints[q]))
        want |= {(q, n + 1, i, -score) for n, (score, i) in enumerate(scored[:5])}
    assert {tuple(r) for r in topk_search.top_k(queries, vectors, query_rows=query_rows).collect()} == want


def test_threshold_search_stops_early():
    vectors = np.array([[i, i // 2] for i in range(1000)], dtype=float)
    lists, read = topk_search.SortedLists(np.arange(1000), vectors), []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray) and at.dtype != bool:
                read.append(at.size)
            return super().__getitem__(at)

    lists.vectors = lists.vectors.view(Counted)
    ids, _ = lists.search(np.array([3.0, 1.0]), own_id=-1, k=5)
    assert ids.tolist() == [999, 998, 997, 996, 995] and sum(read) < 1000


def test_search_goes_on_after_meeting_exactly_k_vectors():
    # The first eight of both lists are nine vectors; two of them score less than those not met yet.
    vectors = np.array([[20, -100], [-100, 20], *[[9, 9]] * 4, *[[10, 10]] * 6, [30, 30]], dtype=float)
    ids, scores = topk_search.SortedLists(np.arange(13), vectors).search(np.array([1.0, 1.0]), own_id=-1, k=9)
    assert ids.tolist() == [12, 6, 7, 8, 9, 10, 11, 2, 3] and scores.tolist() == [60, *[20] * 6, 18, 18]


def test_shards_fit_their_limit(spark):
    rows = [(i, "x" * (i % 90)) for i in range(2000)] + [(5000, "y" * 9000), (None, None), (7, "z")] + [(8, "copy" * 20)] * 200
    docs = spark.createDataFrame([(*r, "old") for r in rows], DOCS)
    got = sharding.assign_shards(docs, limit=4000)
    assert got.columns == ["doc_id", "text", "shard"] and got.count() == len(rows)
    sizes = got.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n"),
                                     F.countDistinct("doc_id", "text").alias("rows")).collect()
    assert all(r.n <= 4000 or r.rows == 1 for r in sizes)
    names = sorted(r.shard for r in sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    written = sharding.write_shards(docs, new_run_dir(spark, "test-shards"), limit=4000)
    assert written.count() == len(rows) and written.select("shard").distinct().count() == len(sizes)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_archives_round_trip_and_lookup(spark):
    pages = [(3, "http://www.a.org/x?q=1", "same"), (1, "https://b.a.org/", "same"), (2, None, None), (4, "odd url", ""),
             (5, "http://a.org/ü", "ü" * 50_000), (5, "http://a.org/ü", "ü" * 50_000), (None, "http://c.de", "same")]
    pages += [(i, f"http://many.net/{i:05}", f"page {i}") for i in range(10, 1600)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, key string")
    root = new_run_dir(spark, "test-archives")
    warc.write_archives(df, root, datetime(2026, 1, 2, tzinfo=timezone.utc))
    got = warc.read_archives(spark, root).collect()
    first = {}
    for i, _, text in sorted((p for p in pages if p[0] is not None), key=lambda p: p[0]):
        first.setdefault(text or "", i)
    want = sorted((str(i), len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                   str(first[h or ""]) if i != first[h or ""] else "None") for i, _, h in pages)
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, str(r.refers_to)) for r in got) == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None) for r in got)
    found = warc.read_archives(spark, root, urls=["http://many.net/00777", "http://www.a.org/x?q=1", "http://none.net/"])
    assert sorted(r.page_id for r in found.collect()) == [3, 777]


def test_token_files_round_trip_and_random_access(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    texts = ["One two  three\n\n   four \t five ", " x", "", None, "don't 'tis    　 y \n", "a <|endoftext|> b",
             "é ü\x1c z\x85 w", "   ", "word " * 3000, "\n \n a"]
    texts += ["".join(random.Random(i).choices("ab' .\n\t1é ", k=60)) for i in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, (None, "no id")]], DOCS)
    root = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(docs, TOKENIZER, root)
    got = sorted(token_files.read_token_files(spark, root).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *range(len(texts))]
    at = 0
    for row, text in zip(got, ["no id", *texts]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.token_ids, "<u4").tolist()) == (at, len(ids), ids), repr(text)
        at += len(ids)
    some = token_files.read_token_files(spark, root, doc_ids=[5, 150, 9999]).collect()
    assert {r.doc_id: r.start for r in some} == {r.doc_id: r.start for r in got if r.doc_id in (5, 150)}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 500), (None, 3), (300, 299)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 500: 500, 299: 299, 300: 299}


def test_near_duplicates_equal_all_pairs(spark):
    random_ = random.Random(3)
    base = [[f"w{random_.randrange(900)}" for _ in range(120)] for _ in range(6)]
    texts = []
    for i in range(90):
        words = list(base[i % 6])
        for _ in range(random_.randrange(8)):
            words[random_.randrange(len(words))] = f"new{random_.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [None, "", " \n", "Two words", "two  WORDS", "one", texts[0].upper(), texts[0], "a b c d e", "a b c d f"]
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], DOCS)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {i + 5: shingles(t) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: tuple(r)[1:] for r in near_dup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert {r.doc_id for r in near_dup.drop_near_duplicates(docs).collect()} == {i for i in sets if group[i] == i}


def test_components_free_their_shuffle_files(spark):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return set(re.findall(r"shuffle_(\d+)_", files.mkString(" ")))

    before, setting = shuffles(), spark.conf.get(FREE_SHUFFLES, None)
    groups = connected_components(spark.range(100).selectExpr("id AS a", "id - id % 10 AS b"))
    time.sleep(1)
    # Only the test whether all components are settled leaves files.
    assert len(shuffles() - before) <= 1
    assert spark.conf.get(FREE_SHUFFLES, None) == setting
    assert groups.count() == groups.count() == 100


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    copied, own, other = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(1, copied, "x"), (2, copied, "x"), (2, own, "x"), (3, other, "x"), (3, other, "y"), (None, copied, "x"),
            (None, "lone words", "x"), (None, "lone words", "x"), (4, None, "x"), (5, None, "x")]
    got = near_dup.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted(
        (str(i), str(t)) for i, t in [(1, copied), (2, own), (3, other), (None, "lone words"), (4, None), (5, None)])


def test_quality_on_held_out_labels(spark, mid_dir):
    docs, labels = read_table(spark, mid_dir, "documents"), read_table(spark, mid_dir, "labels")
    known = labels.where("doc_id % 2 = 0")
    judged = quality.judge_quality(docs, known)
    rest = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("kept", "quality").collect()
    assert len(rest) > 100 and sum(r.kept == (r.quality == 1) for r in rest) >= 0.95 * len(rest)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "en"), (2, "", "a", None), (2, "", "a", None), (None, "some words", "a", "en")],
                                 "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")
    assert [r.kept for r in quality.judge_quality(docs, labels).collect()] == [True] * 4
    assert quality.keep_good(docs, labels).count() == 4
    assert quality.judge_quality(docs.limit(0), labels).count() == 0


def test_sparse_sites_lean_on_their_host(spark):
    rows = [("good", "a", 4.0)] * 400 + [("bad", "a", -4.0)] * 400 + [("bad", "b", 4.0)] * 2
    scored = spark.createDataFrame(rows, "source string, lang string, evidence double").withColumn("has_words", F.lit(True))
    prior = {(r.source, r.lang): r.prior for r in quality.site_priors(scored).collect()}
    assert prior["good", "a"] > 0.9 and prior["bad", "a"] < 0.1 and prior["bad", "b"] < 0.5
