"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns of type long, one row per link in either
    direction; repeated links, loops and nulls are harmless. Returns ``node``
    and ``component``, the smallest node reachable. An empty table gives none.

    Each round hangs every node below its neighbour of lowest random priority,
    if that is lower than its own, and merges the two. This removes a fixed
    share of the remaining links on average, also in long chains. Rounds are
    written to the shared folder, so that a lost executor repeats one at most.
    """
    a, b = links.columns
    edges = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .where("a <> b").distinct(), "links")
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    both = edges.union(edges.select("b", "a"))
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    for round_ in range(1000):
        rank = lambda c, salt=round_: F.struct(F.xxhash64(F.col(c), F.lit(salt)).alias("rank"), F.col(c).alias("id"))
        best = (edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(rank("b")).alias("best"))
                .where(F.col("best") < rank("a")).select(F.col("a").alias("old"), F.col("best.id").alias("new")))
        best = materialize(best, "hooks")
        labels = (labels.join(best, labels["label"] == best["old"], "left")
                  .select("node", F.coalesce("new", "label").alias("label")))
        if round_ % 4 == 3:
            labels = materialize(labels, "labels")
        for end in ("a", "b"):
            edges = (edges.join(best, edges[end] == best["old"], "left")
                     .withColumn(end, F.coalesce("new", end)).drop("old", "new"))
        edges = materialize(edges.where("a <> b").distinct(), "links")
        if edges.isEmpty():
            break
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")
