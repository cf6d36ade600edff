"""Spelling variants and hard negatives against plain versions, with odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from dustline.llm import hard_negatives, spelling, topk_search


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _plain_variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    out, forms = {}, {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if _one_edit(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 10 * n else None
        out[word] = (n, len(near), -near[0][0] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, *out[word])
    return out


def test_spelling_variants_equal_comparing_all_words(spark, monkeypatch):
    random_ = np.random.default_rng(4)
    letters = "abcdeÉéÿ"
    base = ["".join(random_.choice(list(letters), 9)) for _ in range(25)] + ["a" * 70, "b" * 300, "aaaaaaaa"]
    texts = [None, "", "12 - short", "Straßen, STRASSEN straßen"]
    for word in base:
        texts += [f"{word} {word}, {word}"] * 40
        for _ in range(4):
            at, how = int(random_.integers(len(word))), int(random_.integers(3))
            wrong = word[:at] + ("", "x", "x" + word[at])[how] + word[at + 1 :]
            texts += [f"({wrong})"] * int(random_.integers(1, 8))
            texts += [wrong[:-1] + "z "] * 2
    want = _plain_variants(texts)
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    for places in (spelling.PLACES_AT_ONCE, spelling.CARRIED_LETTERS + 1):
        monkeypatch.setattr(spelling, "PLACES_AT_ONCE", places)
        got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
        assert got == want
    assert sum(1 for form, *_ in want.values() if form) > 20
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_roots_follow_forms_to_the_last(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(11)] + [("other", "w9")]
    got = {r.word: r.root for r in spelling.spelling_roots(spark.createDataFrame(chain, "word string, form string")).collect()}
    assert got == {word: "w11" for word, _ in chain}


def test_every_edit_of_a_reduced_word_has_its_key():
    words = [b"abcdefgh", b"hhgfedca"]
    symbols = spelling.reduced(words)
    own, keys = spelling.edit_keys(symbols)
    for row in range(2):
        word = symbols[row].tolist()
        edits = [word[:i] + word[i + 1 :] for i in range(8)]
        edits += [word[:i] + [x] + word[i + rest :] for i in range(9) for x in range(1, 5) for rest in (0, 1) if i + rest <= 8]
        hashes = {int(spelling.edit_keys(np.array([e], np.uint64))[0][0]) for e in edits}
        assert hashes == set(keys[row].tolist()) and int(own[row]) in hashes


def _plain_negatives(rows, anchors):
    out = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-int(np.dot(vector, v)), i, la) for i, (la, v) in rows.items() if len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            below = [(n, i) for n, i, la in scored if la != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(below, 1)}
    return out


@pytest.mark.parametrize("length, anchor_rows", [(3, 1000), (24, 7)])
def test_hard_negatives_equal_scoring_everything(spark, monkeypatch, length, anchor_rows):
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 6)
    random_ = np.random.default_rng(length)
    centres = random_.normal(size=(6, length))
    rows = [(i, int(i % 4), (centres[i % 6] + random_.normal(size=length) / 3).round(1).tolist()) for i in range(900)]
    rows += [(900, 1, [0.0] * length), (901, None, rows[0][2]), (902, 1, None), (903, 1, [float("inf")] * length),
             (910, 0, rows[0][2]), (920, 1, rows[0][2]), (930, 2, [1.0])]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>"),
                                          others=["label"])
    plain = {r.vec_id: (r.label, r.vector) for r in vectors.where("label IS NOT NULL").collect()}
    anchors = vectors.where("vec_id % 10 = 0")
    got = hard_negatives.hard_negatives(anchors.union(anchors), vectors, anchor_rows=anchor_rows)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_negatives(plain, [i for i in plain if i % 10 == 0])
    assert hard_negatives.hard_negatives(anchors, vectors.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(anchors.limit(0), vectors).count() == 0


def test_a_walk_down_the_shared_list_ends_early():
    random_ = np.random.default_rng(1)
    vectors = np.concatenate([random_.normal(size=(19_000, 8)), [10.0] * 8 + random_.normal(size=(1000, 8))]).round(2) * 100
    anchors = np.array([[1000.0] * 8, [990.0] * 8])
    shared = hard_negatives.SharedList(hard_negatives.grouped(anchors)[0], np.arange(20_000), np.zeros(20_000), vectors)
    walked = []
    shared.walk = lambda anchor, walk=shared.walk: (walked.append(s[0].stop) or s for s in walk(anchor))
    ids, scores = hard_negatives.best_positives(shared, anchors[0], -1, 0, 5)
    assert max(walked) < 5000 and scores.tolist() == sorted(vectors @ anchors[0], reverse=True)[:5]
