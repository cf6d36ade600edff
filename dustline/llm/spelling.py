"""Spelling variants: group rare words with the frequent ones that differ by one letter.

Two words one edit apart stay at most one edit apart when their letters are reduced
to a few symbols. So each word gives the keys of all strings within one edit of its
reduced form, a few dozen instead of hundreds over the full alphabet, and meets the
words whose own reduced form has such a key. What meets is then compared as written.
Of two such words, one finding the other is enough, which halves the keys. They are
rolling hashes, so the work for a word grows with its length only.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.session import ship_package

#: Runs of Latin letters, with the characters from U+00C0 to U+00FF.
WORD = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 7, 2
#: A frequent word is another one's form if it is at least so many times as frequent.
DOMINANCE = 10
SYMBOLS = 4
BASE = 0x9E3779B97F4A7C15
#: Letters up to which a word travels with its keys; longer ones are looked up for the few pairs that meet.
CARRIED_LETTERS = 64
#: Places in words that are edited at once; a word that travels with its keys is never cut.
PLACES_AT_ONCE = 100_000


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the distinct words of all texts, A-Z as a-z, with ``min_letters`` and ``min_count`` at least."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.where(F.length("run") >= min_letters).groupBy(lower.alias("word")).agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count)


def reduced(words: list[bytes]) -> np.ndarray:
    """Symbols from 1 on of Latin-1 words of one length, one row each."""
    codes = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.uint64).reshape(len(words), -1)
    return (codes * np.uint64(BASE) >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)


def edit_keys(symbols: np.ndarray, start: int = 0, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the reduced words, and of what one edit at a place from ``start`` to ``end`` makes of them.

    Sums wrap at 2**64, where the base has an inverse, so a deletion shifts what
    follows it back by one place.
    """
    length = symbols.shape[1]
    end = length + 1 if end is None else min(end, length + 1)
    with np.errstate(over="ignore"):
        powers = np.full(length + 1, BASE, dtype=np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        sums = np.concatenate([np.zeros((len(symbols), 1), np.uint64), np.cumsum(symbols * powers[:-1], axis=1)], axis=1)
        whole, inner = sums[:, -1:], slice(start, min(end, length))
        after = slice(start + 1, min(end, length) + 1)
        keys = [sums[:, inner] + (whole - sums[:, after]) * np.uint64(pow(BASE, -1, 2**64))]
        for symbol in range(1, SYMBOLS + 1):
            x = np.uint64(symbol)
            keys.append(whole + (x - symbols[:, inner]) * powers[inner])
            keys.append(sums[:, start:end] + x * powers[start:end] + (whole - sums[:, start:end]) * np.uint64(BASE))
    return whole[:, 0], np.concatenate(keys, axis=1)


def _keys(around: bool):
    """Maps (letters, others...) to (key, others...) for the key of each word's reduced form.

    With ``around``, it gives the keys within one edit instead, and ``same`` for the
    reduced form itself. Two reduced forms are each in the other's neighbourhood, so
    only keys from the word's own one on are kept.
    """
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, symbols in _same_length(batch.column(0)):
                carried = [column.take(members) for column in batch.columns[1:]]
                names = batch.schema.names[1:]
                own = edit_keys(symbols, 0, 0)[0]
                if not around:
                    yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), *carried], names=["key", *names])
                    continue
                for start in range(0, symbols.shape[1] + 1, PLACES_AT_ONCE):
                    keys = np.sort(edit_keys(symbols, start, start + PLACES_AT_ONCE)[1], axis=1)
                    kept = keys >= own[:, None]
                    kept[:, 1:] &= keys[:, 1:] != keys[:, :-1]
                    row, found = pa.array(np.nonzero(kept)[0]), keys[kept]
                    same = found == own[np.nonzero(kept)[0]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(same), *[column.take(row) for column in carried]],
                        names=["key", "same", *names])

    return keys_of


def _same_length(words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Places and symbols of the words, one length and a bounded number of letters at a time."""
    by_length = defaultdict(list)
    for i, word in enumerate(words.to_pylist()):
        by_length[len(word)].append((i, word.encode("latin-1")))
    for length, members in by_length.items():
        step = max(1, PLACES_AT_ONCE // (length + 1))
        for first in range(0, len(members), step):
            some = members[first : first + step]
            yield pa.array([i for i, _ in some]), reduced([word for _, word in some])


def _meetings(words: DataFrame, carried: dict[str, str]) -> DataFrame:
    """Pairs of words whose reduced forms are at most one edit apart, each pair once; ``carried`` and, with other_, its twin.

    A word's keys take many times its room, so they are made in as many tasks as a
    shuffle has.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = words.repartition(parts, "word").select(F.col("word").alias("letters"), *carried)
    fields = ", ".join(f"{name} {kind}" for name, kind in carried.items())
    around = spread.mapInArrow(_keys(True), f"key bigint, same boolean, {fields}")
    own = spread.mapInArrow(_keys(False), f"key bigint, {fields}").withColumnsRenamed({c: f"other_{c}" for c in carried})
    first = next(iter(carried))
    return around.join(own, "key").where(F.col(first) != F.col(f"other_{first}")).where(
        ~F.col("same") | (F.col(first) < F.col(f"other_{first}"))).drop("key", "same")


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, n): all pairs of ``words``, a checkpointed table (word, n), that differ by exactly one letter.

    Each pair stands there in both orders; ``n`` is the other word's count.
    """
    ship_package(words.sparkSession)
    near = F.levenshtein("word", "other_word", 1) == 1
    short = _meetings(words.where(F.length("word") <= CARRIED_LETTERS), {"word": "string", "n": "bigint"}).where(near)
    known = words.where(F.length("word") >= CARRIED_LETTERS).withColumn("id", F.xxhash64("word"))
    met = _meetings(known, {"id": "bigint"}).distinct()
    long = met.join(known, "id").join(known.toDF("other_word", "other_n", "other_id"), "other_id").where(near).where(
        F.greatest(F.length("word"), F.length("other_word")) > CARRIED_LETTERS)
    pairs = short.unionByName(long.select("word", "n", "other_word", "other_n"))
    return pairs.select(F.inline(F.array(
        F.struct("word", F.col("other_word").alias("other"), F.col("other_n").alias("n")),
        F.struct(F.col("other_word").alias("word"), F.col("word").alias("other"), "n"))))


def spelling_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word of (word, form): where following the forms ends.

    Each round doubles the steps that a word has followed. A form is many times as
    frequent as its word, so there are no circles, and a few rounds do.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts with its usual spelling: (word, form, root, n, n_near, form_n).

    Words are those of ``word_counts``. ``form`` is the most frequent word that differs
    by one inserted, deleted or replaced letter, ties to the smallest, if it is at
    least ten times as frequent; else null. ``root`` follows forms to the last, and is
    the word itself without one. ``n_near`` counts all words one letter away. Null and
    empty texts have no words; an empty table gives an empty result. Each repeated row
    counts; columns other than the text are not read.
    """
    words = word_counts(docs).checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("other", "n"), F.struct(-F.col("n"), F.col("other"))).alias("best"))
    joined = words.join(near, "word", "left")
    follows = F.col("best.n") >= DOMINANCE * F.col("n")
    judged = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(follows, F.col("best.other")).alias("form"), F.when(follows, F.col("best.n")).alias("form_n")
                           ).checkpoint()
    roots = spelling_roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
