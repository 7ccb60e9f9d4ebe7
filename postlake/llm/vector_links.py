"""Near-duplicate vectors of equal label, found with one small-world graph per shard."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.components import connected_components
from postlake.llm.vector_graph import Graph
from postlake.session import materialize

SHARD = 4096
"""Vectors in a shard, about."""
BEAM = 16
AUDITED = 64
"""Queries of a shard that are also answered by comparing with every vector."""
LEAST_RECALL = 0.99
MARGIN = 1e-5
"""By how much a cosine of single precision may be off."""


def _build(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # no square overflows
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    first = group.iloc[0]
    return pd.DataFrame([{"label": first["label"], "size": first["size"], "shard": first["shard"], "graph": pickle.dumps(Graph(vectors)),
                          "vectors": vectors.tobytes(), "reps": group["rep"].to_numpy().tobytes(), "copies": group["copies"].to_numpy().tobytes()}])


def near(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, another one at the given cosine in a random direction."""
    off = np.random.default_rng(1).normal(size=vectors.shape)
    off -= (off * vectors).sum(axis=1, keepdims=True) * vectors
    off /= np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * off


def close_pairs(graph: Graph, queries: np.ndarray, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a shard's vector with a cosine of at least ``least`` in double precision.

    Beams are widened until the audited queries find nearly all their pairs. Some
    queries are made for the audit, each near a vector of the shard, as those of
    another shard may have no pair here.
    """
    own = len(queries)
    spots = np.linspace(0, len(vectors) - 1, min(AUDITED, len(vectors))).astype(int)
    queries = np.concatenate((queries, near(vectors[spots], (1 + least) / 2)))
    audited = np.append(np.linspace(0, own - 1, min(AUDITED, own)).astype(int), np.arange(own, len(queries)))
    expected = (queries[audited] @ vectors.T >= least).sum()
    beam = min(BEAM, len(vectors))
    while True:
        a, b = graph.within(queries.astype(np.float32), least - MARGIN, beam)
        sure = np.einsum("nd,nd->n", queries[a], vectors[b]) >= least if len(a) < 1 << 16 else np.concatenate(
            [np.einsum("nd,nd->n", queries[a[i : i + 65536]], vectors[b[i : i + 65536]]) >= least for i in range(0, len(a), 65536)])
        a, b = a[sure], b[sure]
        if np.isin(a, audited).sum() >= LEAST_RECALL * expected or beam >= len(vectors):
            return a[a < own], b[a < own]
        beam = min(2 * beam, len(vectors))


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                read = lambda c, kind: np.frombuffer(row[c], kind)
                reps, copies = read("reps", np.int64), read("copies", np.int64)
                vectors = read("vectors", np.float64).reshape(-1, row["size"])
                same = row["shard"] == row["other"]
                queries = vectors if same else read("queries", np.float64).reshape(-1, row["size"])
                a, b = close_pairs(pickle.loads(row["graph"]), queries, vectors, least)
                if same:  # each pair once, whichever side found it
                    key = np.unique(np.minimum(a, b) * len(reps) + np.maximum(a, b))
                    a, b = key // len(reps), key % len(reps)
                    a, b = a[a != b], b[a != b]
                else:
                    reps, copies = np.concatenate((reps, read("query_reps", np.int64))), np.concatenate((copies, read("query_copies", np.int64)))
                    a = a + len(vectors)
                links = np.bincount(a, copies[b], len(reps)) + np.bincount(b, copies[a], len(reps))
                label = reps.copy()
                while True:
                    before = label.copy()
                    np.minimum.at(label, a, label[b])
                    np.minimum.at(label, b, label[a])
                    if (label == before).all():
                        break
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(reps[some]), pa.array(label[some]), pa.array(links[some].astype(np.int64))], ["rep", "other", "links"])
    return run


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                 least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    IDs are of type long. Returns one row per row of ``vectors``: the ID,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest ID
    reachable by links, its own included) and ``kept`` (whether it is that
    one). Vectors that are null, empty, zero or hold a null or non-finite
    number, and those with a null label, link with nothing, nor do vectors of
    different length. Equal vectors are compared once, however many there are.
    Searches find nearly all pairs; audits in every shard see to that. Pairs
    found are checked in double precision. Other columns are ignored; an empty
    table gives no rows.
    """
    numbers = F.col("vector")
    vectors = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                             F.col(vector_column).cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & F.col("id").isNotNull() & F.exists(numbers, lambda x: x != 0)
             & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    key = F.when(F.coalesce(sound, F.lit(False)), F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(1), "vector", "label").alias("b")))
    keyed = vectors.withColumn("key", key)
    own = materialize(keyed.select("id", "key"), "vector-keys")
    groups = materialize(keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector")), "distinct-vectors")
    sizes = groups.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    shards = materialize(groups.join(sizes, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("rep"), F.col("shards")).cast("int"))
                         .select("label", "size", "shard", "rep", "copies", "vector").groupBy("label", "size", "shard")
                         .applyInPandas(_build, "label string, size int, shard int, graph binary, vectors binary, reps binary, copies binary"), "vector-graphs")
    asked = shards.select("label", "size", F.col("shard").alias("other"), F.col("vectors").alias("queries"),
                          F.col("reps").alias("query_reps"), F.col("copies").alias("query_copies"))
    links = materialize(shards.join(asked, ["label", "size"]).where("shard <= other").repartition(F.col("label"), F.col("shard"), F.col("other"))
                        .mapInArrow(_compare(least), "rep long, other long, links long"), "vector-links")
    joined = connected_components(links.select("rep", "other")).withColumnRenamed("node", "rep")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    found = (groups.select("key", "rep", "copies").join(counts, "rep", "left").join(joined, "rep", "left")
             .select("key", F.coalesce("component", "rep").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    component = F.coalesce("component", "id")
    return (own.join(found, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
