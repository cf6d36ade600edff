"""Quality classifier: hierarchical empirical Bayes over documents, hosts and paths.

A logistic model on text statistics gives each document's own evidence. Sites bear
evidence too: the mean of their documents' probabilities, shrunk toward the host's
mean for a path and toward the global mean for a host. How strongly is estimated
from the groups themselves: the less they differ beyond chance, the stronger, and
sites with few documents lean on what stands above them. A document's posterior
joins its own evidence with its site's prior.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.session import new_run_dir

#: Labelled documents that the text model is fitted on, at most; the rest of the work covers all documents.
FIT_ROWS = 20_000
#: Posterior probability of good quality from which a document is kept.
KEEP_FROM = 0.5
#: Bounds for the strength of shrinking, in documents.
STRENGTH = (10.0, 10_000.0)

SITE_LEVELS = ("source", "lang")
#: Up to so many sites, a few dozen bytes each, their priors are sent to every task.
BROADCAST_SITES = 100_000


def text_statistics(text: Column) -> Column:
    """A struct of the text's statistics, each a share or a logarithm; null for a text without words."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    chars, n = F.length(text), F.size(words)

    def share(pattern: str) -> Column:
        return (chars - F.length(F.regexp_replace(text, pattern, ""))) / chars

    found = {
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"\p{Nd}+"),
        "marks": share(r"[#$%&*<>{}=_~^\\\\]+"),
        "shouts": share("!+"),
        "bars": share(r"\|+"),
        "fresh_words": F.log(F.size(F.array_distinct(words)) / n),
        "word_count": F.log(n.cast("double")),
        "word_length": F.log(chars / n),
    }
    return F.when(n > 0, F.struct(*[value.alias(name) for name, value in found.items()]))


def _expanded(x: np.ndarray) -> np.ndarray:
    """Statistics with their squares and products, and a constant."""
    pairs = [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i, x.shape[1])]
    return np.column_stack([np.ones(len(x)), x, *pairs])


def fit_text_model(features: np.ndarray, good: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method until the steps vanish."""
    x = _expanded(features)
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge * len(x) / 100)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - good) + penalty * weights
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty) + 1e-9 * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _labelled_sample(measured: DataFrame, labels: DataFrame, fit_rows: int) -> np.ndarray:
    """Statistics and label of the ``fit_rows`` labelled documents whose ids have the smallest hashes.

    Hashes are uniform, so a threshold leaves slightly more rows than are wanted, over
    all tasks together; only those are sorted and sent to the driver.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    size = measured.select("doc_id").join(known, "doc_id").count()
    place = F.xxhash64("doc_id")
    share = (fit_rows + 10 * fit_rows**0.5) / max(size, 1)
    if share < 1:
        low = place < int(-(2**63) + share * 2**64)
        measured, known = measured.where(low), known.where(low)
    features = [f"coalesce(measured.`{name}`, 0D)" for name in measured.schema["measured"].dataType.names]
    return measured.join(known, "doc_id").orderBy(place, F.xxhash64("measured")).limit(fit_rows).selectExpr(
        *features, "double(good)").toPandas().to_numpy()


def fitted_evidence(measured: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Column:
    """Log odds of good quality as an expression over the column ``measured``, which holds ``text_statistics``.

    The model is fitted on labelled documents, at most ``fit_rows`` of them, chosen
    by a hash of their id; labels of 0 or 1 count, null ones don't. With labels of
    one kind only, or none, no text bears evidence and all log odds are 0, as they
    always are for a text without words.
    """
    names = measured.schema["measured"].dataType.names
    sample = _labelled_sample(measured, labels, fit_rows)
    x, good = sample[:, :-1], sample[:, -1]
    if len(set(good.tolist())) < 2:
        return F.lit(0.0)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = iter(fit_text_model((x - mean) / spread, good).tolist())
    z = [(F.col("measured")[name] - float(m)) / float(s) for name, m, s in zip(names, mean, spread)]
    score = reduce(add, [F.lit(next(weights)), *[a * next(weights) for a in z],
                         *[a * b * next(weights) for i, a in enumerate(z) for b in z[i:]]])
    return F.when(F.isnotnull("measured"), F.greatest(F.lit(-20.0), F.least(F.lit(20.0), score))).otherwise(0.0)


def site_priors(scored: DataFrame, sites: Sequence[str] = SITE_LEVELS) -> DataFrame:
    """Shrunken mean probability of good quality per site: (sites, prior).

    ``sites`` name the levels from the host down. At each level a group's mean is
    drawn toward its parent's prior with the weight of ``within / between``
    documents: the variance inside groups over the variance between their true means.
    Null is a site like any other.
    """
    p = 1 / (1 + F.exp(-F.col("evidence")))
    groups = scored.where("has_words").groupBy(*sites).agg(
        F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")).checkpoint()
    overall = groups.agg(F.sum("total") / F.sum("n")).first()[0]
    priors = None
    for depth in range(1, len(sites) + 1):
        level = list(sites[:depth])
        means = groups.groupBy(*level).agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
        strength = _strength(means)
        if priors is None:
            means = means.withColumn("parent", F.lit(0.5 if overall is None else overall))
        else:
            above = priors.select(*[F.col(c).alias(f"_{c}") for c in level[:-1]], F.col("prior").alias("parent"))
            means = means.join(above, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}"))
                                                                  for c in level[:-1]]))
        priors = means.select(*level, ((F.col("total") + strength * F.col("parent")) / (F.col("n") + strength))
                              .alias("prior"))
    return priors


def _strength(means: DataFrame) -> float:
    """Documents that a parent's prior weighs, from the groups' counts, sums and sums of squares."""
    groups, n, squared_n, inside, total, between = means.agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n")), F.sum(F.expr("squares - total * total / n")),
        F.sum("total"), F.sum(F.expr("total * total / n"))).first()
    if not n or groups < 2 or n == groups:
        return STRENGTH[1]
    within = inside / (n - groups)
    spread = (between - total * total / n - (groups - 1) * within) / (n - squared_n / n)
    return float(np.clip(within / spread, *STRENGTH)) if spread > 0 else STRENGTH[1]


def _with_posterior(scored: DataFrame, rows: DataFrame, sites: Sequence[str]) -> DataFrame:
    """``rows`` with site_prior, posterior and kept; the priors come from ``scored``, which has the same documents.

    Both have (sites, evidence, has_words). Priors of few sites are broadcast, so
    that the rows stay where they are.
    """
    priors = site_priors(scored, sites).select(*[F.col(c).alias(f"_{c}") for c in sites], F.col("prior")).checkpoint()
    if priors.count() <= BROADCAST_SITES:
        priors = F.broadcast(priors)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in sites])
    overall = scored.where("has_words").agg(F.avg(1 / (1 + F.exp(-F.col("evidence"))))).first()[0] or 0.5
    overall = float(np.clip(overall, 1e-6, 1 - 1e-6))
    prior = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.coalesce(F.col("prior"), F.lit(overall))))
    odds = F.log(F.col("site_prior") / (1 - F.col("site_prior"))) + F.when(F.col("has_words"), F.col("evidence") - float(
        np.log(overall / (1 - overall)))).otherwise(0.0)
    return rows.join(priors, same, "left").withColumn("site_prior", prior).withColumn(
        "posterior", 1 / (1 + F.exp(-odds))).withColumn("kept", F.col("posterior") >= KEEP_FROM)


def judge_quality(docs: DataFrame, labels: DataFrame, sites: Sequence[str] = SITE_LEVELS) -> DataFrame:
    """Every document's posterior: (doc_id, evidence, site_prior, posterior, kept).

    The evidence is corrected for the share of good documents overall, which the
    site's prior replaces. A document without words (null, empty or white space) has
    only its site's prior. Repeated rows are judged alike; an empty table gives an
    empty result. Other columns are not read.
    """
    measured = docs.select("doc_id", *sites, text_statistics(F.col("text")).alias("measured")).checkpoint()
    scored = measured.select("doc_id", *sites, F.isnotnull("measured").alias("has_words"),
                             fitted_evidence(measured, labels).alias("evidence"))
    return _with_posterior(scored, scored, sites).select("doc_id", "evidence", "site_prior", "posterior", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, sites: Sequence[str] = SITE_LEVELS) -> DataFrame:
    """Documents whose posterior, as in ``judge_quality``, reaches ``KEEP_FROM``; all columns stay.

    The documents are written once to the work folder with their statistics, and each
    is judged where it is read again; texts are neither shuffled nor measured twice.
    Meanwhile columns that the judgement doesn't need have other names, so none can
    clash with its own.
    """
    needed = {"doc_id", "text", *sites}
    names = [name if name in needed else f"column_{i}" for i, name in enumerate(docs.columns)]
    folder = new_run_dir(docs.sparkSession, "measured-documents")
    docs.toDF(*names).withColumn("measured", text_statistics(F.col("text"))).write.parquet(folder)
    measured = docs.sparkSession.read.parquet(folder)
    rows = measured.withColumn("has_words", F.isnotnull("measured")).withColumn(
        "evidence", fitted_evidence(measured, labels)).drop("measured")
    return _with_posterior(rows.select(*sites, "has_words", "evidence"), rows, sites).where("kept").select(
        *[F.col(own).alias(name) for own, name in zip(names, docs.columns)])
