"""Exact copies, clusters and hard negatives against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlake.llm import centroids as CT
from postlake.llm import hard_negatives as HN
from postlake.llm.exact_copies import find_exact_copies, fold_case

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_copies_match_plain_grouping(spark):
    rng = random.Random(5)
    start = "The same opening line for all. " * 10
    texts = ["", None, "a", "A", "É", "é", "ÀB", "Àb", "x" * 100_000, "X" * 100_000,
             start + "one", start + "two", start + "ONE", " a", "a "]
    rows = [(i, rng.choice(texts)) for i in range(400)] + [(1000, "only once"), (None, "a"), (7, "a"), (7, "a"), (None, "null id"), (None, "null id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"digest": F.lit("own"), "group_size": F.lit(0)})
    got = find_exact_copies(docs.repartition(5), columns=("text", "digest")).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    assert len(got) == len(rows)
    kept = defaultdict(int)
    for r in got:
        own = groups[(r["text"] or "").translate(LOWER)]
        assert r["group_size"] == len(own) and r["digest"] == "own"
        assert r["keep_id"] == max((i for i in own if i is not None), default=None)
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
        kept[(r["text"] or "").translate(LOWER)] += r["kept"]
    assert kept == dict.fromkeys(groups, 1)


def test_exact_copies_use_no_python_workers(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "A")], "doc_id long, text string")
    plan = find_exact_copies(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_only_capital_letters_of_ascii_are_folded(spark):
    row = spark.createDataFrame([("AZİÉß",)], "t string").select(fold_case(F.col("t"))).first()
    assert row[0] == "azİÉß"


def _clusters(rows, clusters, rounds, scale):
    """The same clustering with whole numbers of unlimited size."""
    own = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    order = sorted(own, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [own[i] for i in order[:clusters]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centres)), key=lambda k: (far(v, centres[k]), k))
    for _ in range(rounds):
        held = defaultdict(list)
        for v in own.values():
            held[nearest(v)].append(v)
        for k, vs in held.items():
            centres[k] = [sum(c) // len(vs) for c in zip(*vs)]
    return {i: (k := nearest(v), far(v, centres[k]), centres[k]) for i, v in own.items()}


@pytest.mark.parametrize("kind", ["spread", "tied"])
def test_clusters_match_exact_arithmetic(spark, kind):
    rng = np.random.default_rng(3)
    if kind == "spread":
        vectors = rng.normal(size=(300, 6)) + rng.integers(-1, 2, (300, 1))
    else:  # few different vectors, on a line: many equal distances
        vectors = np.outer(rng.integers(0, 9, 300), np.ones(6)) / 64
    good = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (904, [math.nan] * 6), (905, [math.inf] + [0.0] * 5), (906, [1e300] * 6)]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>").withColumns({"cluster": F.lit("x"), "vector": F.lit(1)})
    got = {r["vec_id"]: r for r in CT.cluster_vectors(table.repartition(4), clusters=8, rounds=10, size=6, scale=64).collect()}
    want = _clusters(good, 8, 10, 64)
    assert {i: (r["cluster"], r["distance"], r["centroid"]) for i, r in got.items()} == want
    assert {r["inertia"] for r in got.values()} == {sum(d for _, d, _ in want.values())}
    for k in {k for k, _, _ in want.values()}:
        assert {r["cluster_inertia"] for r in got.values() if r["cluster"] == k} == {sum(d for c, d, _ in want.values() if c == k)}


def test_pivots_rule_out_most_centroids_and_never_the_nearest():
    rng = np.random.default_rng(8)
    centres = rng.integers(-900, 900, (8, 16))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-90, 90, (400, 16))
    simplex = CT.choose_pivots(vectors[::9])
    left = CT.possible(simplex.apexes(vectors), simplex.apexes(centres))
    nearest = CT.squared_distances(vectors, centres).argmin(axis=1)
    assert left[np.arange(400), nearest].all() and left.mean() < 0.3


def _negatives(rows, asks, scale=256):
    own = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows]
    out = []
    for n, (i, label, v) in enumerate(own):
        if not asks(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, l) for m, (j, l, w) in enumerate(own) if m != n)
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(t, k) for t, k, l in scored if l != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out += [(i, j, rank + 1, k, -s, -t) for rank, (t, k) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("block", [HN.BLOCK, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(HN, "BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(240, 5)) / 3
    vectors[40:80] = vectors[40]  # one common vector: many equal scores
    vectors[80:90] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None, [1.0] * 5), (501, 1, None), (502, 1, [1.0, None, 0.0, 0.0, 0.0]), (503, 1, [math.nan] * 5), (510, 1, []), (None, 1, [1.0] * 5), (520, 2, [1.0] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumns({"row": F.lit("x"), "score": F.lit(1)})
    rows = [(i, l, np.float32(v).astype(float).tolist()) for i, l, v in rows]
    got = HN.mine_hard_negatives(table.repartition(3), "vec_id % 10 = 0")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == _negatives(rows, lambda i: i % 10 == 0)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert find_exact_copies(docs).collect() == []
    assert CT.cluster_vectors(vectors).collect() == []
    assert HN.mine_hard_negatives(vectors, "vec_id % 50 = 0").collect() == []
