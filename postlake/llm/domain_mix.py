"""Mixes documents to target shares of tokens per domain, with soft membership.

A classifier learnt from labelled documents gives each document's probability
of belonging to each domain. Projected gradient steps then find a nonnegative
rate per document, as close to 1 as possible, with which the expected tokens
of every domain meet their targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import FOLDED_CODES, WHITE, Slice, runs, slices, span_hashes, words
from postlake.session import materialize

FEATURES = 1 << 18
TRAINING_ROWS = 8_000
"""Labelled documents that the classifier is fitted on, give or take chance; a hash of the ID picks them.
Each domain has an equal part, and what a rare one leaves goes to the others."""
LEAST_ROWS = 10
"""Documents of these that must have a word for it to count."""
EPOCHS = 8
SIGNS = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])
STEPS = 50
HALVINGS = 4
"""Times that a step which makes things worse is halved before it is taken back."""
TOLERANCE = 1e-4


def _features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per row; then the distinct hashed words, without punctuation, and their rows."""
    n_words = np.bincount(words(part)[2], minlength=part.rows)
    starts, ends, rows = runs(~(WHITE | SIGNS)[part.data], part.offsets)
    codes = (span_hashes(part.data, starts, ends, FOLDED_CODES) & np.uint64(FEATURES - 1)).astype(np.int64)
    distinct = np.unique(rows * FEATURES + codes)
    return n_words, distinct & (FEATURES - 1), distinct // FEATURES


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _posteriors(weights: np.ndarray, codes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Domain probabilities of n texts; the last weight of a domain is its constant."""
    return _softmax(np.stack([np.bincount(rows, w[codes], n) for w in weights[:, :-1]], axis=1) + weights[:, -1])


def fit_domains(examples: DataFrame, domains: list[str], texts: DataFrame | None = None) -> np.ndarray:
    """Softmax regression on the words that a text has; examples have ``id``, ``domain`` and ``text``.

    With ``texts`` (``id``, ``text``), examples have no text: those that are
    picked, a bounded number, are looked up there.

    A word counts by how much its log odds differ between a domain and the
    others. Otherwise the many words that tell nothing, taken together, fit the
    examples as well as the few that do, and new texts are judged by chance.
    """
    examples = examples.where(F.col("domain").isin(domains))
    held = dict(examples.groupBy("domain").count().collect())
    room, picked = TRAINING_ROWS, F.lit(False)
    for i, domain in enumerate(sorted(held, key=held.get)):
        taken = min(held[domain], room // (len(held) - i))
        room -= taken
        picked |= (F.col("domain") == domain) & (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (taken << 30) // held[domain])
    rows = examples.where(picked)
    if texts is not None:
        rows = texts.join(F.broadcast(rows), "id").dropDuplicates(["id"])
    rows = rows.select("domain", "text").toArrow()
    labels = np.array([domains.index(x) for x in rows["domain"].to_pylist()], np.int64)
    parts = [(labels[p.first : p.last], *_features(p)[1:]) for p in slices(rows["text"], 1 << 18)]
    times = np.zeros((len(domains), FEATURES), np.int64)
    for own, codes, at in parts:
        for k in range(len(domains)):
            times[k] += np.bincount(codes[own[at] == k], minlength=FEATURES)
    common = np.flatnonzero(times.sum(axis=0) >= LEAST_ROWS)
    place = np.full(FEATURES, -1)
    place[common] = np.arange(len(common))
    parts = [(own, place[codes[place[codes] >= 0]], at[place[codes] >= 0]) for own, codes, at in parts]

    counts = np.bincount(labels, minlength=len(domains))
    odds = lambda n, of: np.log((n + 1) / (of + 2))
    times = times[:, common]
    telling = odds(times, counts[:, None]) - odds(times.sum(axis=0) - times, counts.sum() - counts[:, None])
    scale = np.append(telling**2, np.ones((len(domains), 1)), axis=1)
    weights = np.zeros((len(domains), len(common) + 1))
    if len(labels):
        weights[:, -1] = np.where(counts > 0, np.log(np.maximum(counts, 1) / len(labels)), -1e3)
    seen = np.full_like(weights, 1e-2)
    for _ in range(EPOCHS):
        for own, codes, at in parts:
            off = _posteriors(weights, codes, at, len(own))
            off[np.arange(len(own)), own] -= 1
            for k in range(len(domains)):
                step = np.append(np.bincount(codes, off[at, k], len(common)), off[:, k].sum()) * scale[k]
                seen[k] += step**2
                weights[k] -= 0.1 * scale[k] * step / np.sqrt(seen[k])
    # The constants are those of the examples as a whole, not of the picked ones.
    weights[:, -1] += [np.log(held[d] / sum(held.values()) * len(labels) / n) if n else 0 for d, n in zip(domains, counts, strict=True)]
    out = np.zeros((len(domains), FEATURES + 1), np.float32)
    out[:, common], out[:, -1] = weights[:, :-1], weights[:, -1]
    return out


def fit_rates(table: DataFrame, targets: np.ndarray) -> list[list[float]]:
    """Steps after which the rates' expected tokens per domain meet the targets.

    A document's rate starts at 1. Each step moves it by its domains'
    probabilities times one number per domain, down the gradient of the squared
    misses, and back to its ``least`` or ``most`` rate if it passes that. The numbers
    are scaled by how the documents above their least rate answer. Rates
    are not stored: a pass over the table computes them from the steps so far
    and sums on the cluster what the next step needs. A step that makes the
    misses worse is halved, and taken back if that does not help either. Steps
    end when they no longer help. A target of NaN leaves its domain as it comes.
    """
    steps: list[list[float]] = []
    n, before, halvings = len(targets), np.inf, 0
    aimed = np.flatnonzero(~np.isnan(targets))
    while True:
        own = lambda k: F.col("domains")[k] * F.col("n_tokens")
        sums = table.withColumn("rate", rate_column(steps)).agg(
            *(F.sum(F.col("rate") * own(k)) for k in range(n)),
            *(F.sum(F.when(F.col("rate") > F.col("least"), own(i) * F.col("domains")[k])) for i in range(n) for k in range(n))).first()
        sums = np.array([x or 0 for x in sums], float)
        missing, spread = (targets - sums[:n])[aimed], sums[n:].reshape(n, n)[np.ix_(aimed, aimed)]
        off = np.abs(missing).sum()
        if off >= before:
            if halvings == HALVINGS:
                return steps[:-1]
            steps[-1] = [x / 2 for x in steps[-1]]
            halvings += 1
            continue
        if off <= TOLERANCE * targets[aimed].sum() or off > 0.99 * before or len(steps) == STEPS:
            return steps
        before, halvings = off, 0
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-12))
        # Domains that no document tells apart move together.
        step = np.zeros(n)
        step[aimed] = np.linalg.pinv(spread / np.outer(scale, scale), rcond=1e-2) @ (missing / scale) / scale
        steps.append(step.tolist())


def rate_column(steps: list[list[float]]):
    """A document's rate after the given steps."""
    if not steps:
        return F.lit(1.0)
    path = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    moved = lambda rate, step: F.greatest(F.col("least"), F.least(F.col("most"), rate + F.aggregate(
        F.zip_with(step, F.col("domains"), lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)))
    return F.aggregate(path, F.lit(1.0), moved)


def mix_domains(docs: DataFrame, examples: DataFrame, shares: dict[str, float], id_column: str = "doc_id",
                text_column: str = "text", whole: str | None = None, thin: bool = False,
                texts: DataFrame | None = None) -> DataFrame:
    """Find how often to use each document so that domains meet their shares of all tokens.

    ``examples`` has ``id``, ``domain`` and ``text``, or no text if it is found
    by ``id`` in ``texts``; rows of other domains or without one are left out. ``shares`` are relative weights; the target total
    is the words of ``docs``, or with ``whole`` as many as let that domain keep
    all it has. With ``thin``, documents most likely of that domain are used
    once each and the others at most once: the other domains' shares are then
    upper bounds, and a domain that holds less stays as it is. Returns one row per row of
    ``docs``: the ID, ``n_tokens`` (words), ``domains`` (probabilities, in the
    order of ``shares``), ``rate`` (0 or more) and ``copies``, the rate rounded
    up or down by a hash of the ID, so that its mean is the rate. Null and
    empty texts have no words, and get the rate of their posteriors, which are
    the domains' shares of the examples. Targets that no rates can meet are
    approached. A domain without examples is never predicted; without any
    examples all domains are equally likely. Other columns
    are ignored; an empty table gives no rows.
    """
    spark, names = docs.sparkSession, list(shares)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    weights = spark.sparkContext.broadcast(fit_domains(examples, names, texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                n_words, codes, rows = _features(part)
                found = _posteriors(weights.value, codes, rows, part.rows).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), pa.array(n_words), pa.array(list(found), pa.list_(pa.float64()))],
                                                 ["id", "n_tokens", "domains"])

    table = materialize(docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_tokens long, domains array<double>"), "domains")
    weights_of = np.array(list(shares.values()), float) / sum(shares.values())
    own = F.col("domains")[names.index(whole)] / float(weights_of[names.index(whole)]) if whole else F.lit(1)
    targets = weights_of * (table.agg(F.sum(F.col("n_tokens") * own)).first()[0] or 0)
    least, most = F.lit(0.0), F.lit(float("inf"))
    if thin:
        least, most = (F.col("domains")[names.index(whole)] >= F.array_max("domains")).cast("double"), F.lit(1.0)
        held = table.agg(*(F.sum(F.col("n_tokens") * F.col("domains")[k]) for k in range(len(names)))).first()
        targets = np.minimum(targets, [x or 0 for x in held])
        targets[names.index(whole)] = np.nan
    table = table.withColumns({"least": least, "most": most})
    chance = (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) + 0.5) / (1 << 30)
    return (table.withColumn("rate", rate_column(fit_rates(table, targets)))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")).drop("least", "most").withColumnRenamed("id", id_column))
