"""Mines hard negatives: for an anchor and a positive, the best rows of other labels that score a bit less.

Every anchor meets every row, in cells of a grid of anchor blocks and row
blocks. A first grid finds the positives. Each positive asks for negatives
below an upper and above a lower limit, and these windows overlap. The upper
limits of an anchor's positives cut the scores into slots that do not. A cell
of the second grid keeps the best few rows of each slot, and so do the merges
of cells. The best rows of a window are then the first ones of its own slot
and those after it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.centroids import matrix
from postlake.session import materialize

BLOCK = 16_384
"""Rows in a block, about; a task holds two blocks."""
SCORES = 1 << 20
"""Scores that are held at a time."""
LARGEST = 1 << 22
"""Components must stay below this, so that a hundred times a score fits in 64 bits."""


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; in floating point where that is exact."""
    most = max(1, int(np.abs(anchors).max(initial=0))) * max(1, int(np.abs(rows).max(initial=0)))
    kind = np.float64 if most * anchors.shape[1] < 1 << 53 else np.int64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def _first(groups: np.ndarray, scores: np.ndarray, places: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` best scores of each group, of equal ones those with the smallest place."""
    order = np.lexsort((places, -scores, groups))
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < most]


def _cell(anchors: pa.Table, rows: pa.Table, most: int) -> pa.Table:
    """The best rows of each anchor, or of each of its slots, in one pair of blocks."""
    names = ["anchor", "slot", "score", "id", "row"]
    empty = pa.table({n: pa.array([], pa.int64()) for n in names})
    if not anchors.num_rows or not rows.num_rows:
        return empty
    rows = rows.sort_by([("id", "ascending"), ("row", "ascending")])
    read = lambda table, name: table[name].to_numpy()
    own, others = (matrix(t["vector"].combine_chunks(), np.int64) for t in (anchors, rows))
    own_rows, own_labels, labels, ids, numbers = read(anchors, "row"), read(anchors, "label"), read(rows, "label"), read(rows, "id"), read(rows, "row")
    limits = matrix(anchors["limits"].combine_chunks(), np.int64) if "limits" in anchors.column_names else None
    found = []
    step = max(1, SCORES // len(others))
    for i in range(0, len(own), step):
        part = slice(i, i + step)
        scores = _scores(own[part], others)
        same = own_labels[part, None] == labels
        if limits is None:
            wanted = same & (own_rows[part, None] != numbers)
            held = np.where(wanted, scores, np.iinfo(np.int64).min)
            if held.shape[1] > most:  # what is below an anchor's last best score is out
                wanted &= held >= np.partition(held, -most, axis=1)[:, -most, None]
            a, b = np.nonzero(wanted)
            slots = np.zeros(len(a), np.int64)
        else:
            a, b = np.nonzero(~same & (scores <= limits[part, 1, None]) & (scores >= limits[part, 0, None]))
            slots = (limits[part, 1:][a] >= scores[a, b][:, None]).sum(axis=1) - 1
        best = _first(a * limits.shape[1] + slots if limits is not None else a, scores[a, b], b, most)
        a, b, slots = a[best], b[best], slots[best]
        found.append(pa.table([own_rows[part][a], slots, scores[a, b], ids[b], numbers[b]], names))
    return pa.concat_tables(found)


def _meet(anchors: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """Bring every anchor block together with every row block and keep the best rows of each slot."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    across = max(1, -(-anchors.count() // BLOCK))
    down = max(cores, -(-rows.count() // BLOCK))
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "across", "down"]
    left = anchors.withColumn("across", block(across)).withColumn("down", every(down)).groupBy(*keys)
    right = rows.withColumn("down", block(down)).withColumn("across", every(across)).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(lambda a, b: _cell(a, b, most), "anchor long, slot long, score long, id long, row long")
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                        scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and positive, find rows of other labels that are nearly as close.

    ``anchors`` is an SQL condition on the columns of ``vectors``. A row's
    score is its inner product with the anchor, after each component x has
    become floor(``scale`` * x). An anchor's positives are its first
    ``positives`` other rows of the same label, by falling score, then rising
    ID. A positive's negatives are the first ``negatives`` rows of another label
    whose score is from ``percent[0]`` to ``percent[1]`` percent of its own.

    IDs and labels are of type long. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; a
    positive without negatives gives no row. Rows with a null ID or label, and
    vectors that are null, empty or hold a null or non-finite component, take
    no part; nor do those with a component of 2**22 or more after scaling, whose
    scores exceed a long. Vectors of different lengths are not compared.
    Repeated rows count each. Other columns are ignored; an empty table gives no
    rows.
    """
    numbers = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(F.expr(anchors), F.lit(False)).alias("asks"))
    sound = (F.size(numbers) > 0) & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST))
    rows = materialize(rows.where(sound & F.col("id").isNotNull() & F.col("label").isNotNull())
                       .select("id", "label", "asks", F.size(numbers).alias("size"), F.transform(numbers, lambda x: F.floor(x * scale).cast("int")).alias("vector"),
                               F.monotonically_increasing_id().alias("row")), "scaled-vectors")
    asking = materialize(rows.where("asks").drop("asks"), "anchors")
    rows = rows.drop("asks")
    found = materialize(_meet(asking, rows, positives), "positives")

    low, high = percent
    # A negative score leaves no room between the two shares of itself.
    window = found.where("score >= 0").withColumns({"least": F.expr(f"(score * {low} + 99) div 100"), "limit": F.expr(f"(score * {high}) div 100")})
    # The least score that any positive asks for, then the upper limits, falling; missing ones repeat the last.
    limits = (window.groupBy("anchor").agg(F.min("least").alias("least"), F.sort_array(F.collect_list("limit"), asc=False).alias("limits"))
              .select(F.col("anchor").alias("row"), F.concat(F.array("least"), "limits", F.array_repeat(F.element_at("limits", -1), F.lit(positives) - F.size("limits"))).alias("limits")))
    slots = _meet(asking.join(limits, "row"), rows, negatives)
    merged = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id", "row", "slot"))).alias("found"))
    own_slot = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("limit"))) - 1
    fits = F.expr(f"slice(filter(found, x -> x.slot >= own AND -x.below >= least), 1, {negatives})")
    return (window.withColumn("own", own_slot).join(merged, "anchor").join(asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.posexplode(fits).alias("rank", "found"))
            .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("found.id").alias("negative_id"),
                    "positive_score", (-F.col("found.below")).alias("negative_score")))
