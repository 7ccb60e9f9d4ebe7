"""Join of documents whose word n-gram sets have a high Jaccard similarity.

The n-grams, ordered by hash, are cut into fragments (vertical partitioning).

1. Each document's set is cut along the fragments. A fragment's task sees all
   sets' n-grams in its range, counts in how many sets each one occurs, and
   sends back only those that more than one set has.
2. With the counts of all fragments, a set keeps as probes its rarest n-grams,
   as many as two similar sets can't both miss. Sets whose rarest n-grams are
   theirs alone, nearly all of a corpus, drop out here.
3. Sets that share a probe form clusters. Inside a cluster, pairs of blocks of
   sets are compared: overlaps are counted fragment by fragment and summed per
   pair. No row per pair is ever made, and no pair that may link is left out.

Documents with equal sets are one set from step 3 on, however many they are.
Different texts of similar size in one large cluster cost time with the square
of their number; texts whose sizes rule out a link are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.arrays import (FOLDED_CODES, Slice, mix, pack, pack_sorted, slices, span_hashes,
                                 unpack, unpack_sorted, windows, words)
from postlake.llm.components import connected_components
from postlake.session import materialize

BLOCK_KEYS = 4_000_000
"""N-grams that a task holds before it sends them on."""
BLOCK_SETS = 128
"""Sets in a block of a cluster."""
COLUMNS = 8192
"""N-grams whose overlaps are counted at a time."""


def ngram_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each row, rising within the row, and where each row's begin and end."""
    starts, ends, rows = words(part)
    hashes = span_hashes(part.data, starts, ends, FOLDED_CODES)
    grams, at = windows(hashes, rows, size)
    at = rows[at]
    counts = np.bincount(rows, minlength=part.rows)
    for n in range(1, size):  # a shorter text is one n-gram of its own
        short = np.flatnonzero(counts == n)
        if len(short):
            own, first = windows(hashes, rows, n)
            fits = np.isin(rows[first], short)
            grams, at = np.concatenate((grams, own[fits])), np.concatenate((at, rows[first[fits]]))
    order = np.argsort(at, kind="stable")
    grams, at = grams[order], at[order]
    bounds = np.searchsorted(at, np.arange(part.rows + 1))
    for i in np.flatnonzero(np.diff(bounds) > 1):
        grams[bounds[i] : bounds[i + 1]].sort()
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (at[1:] != at[:-1])
    return grams[fresh], np.concatenate(([0], np.cumsum(fresh)))[bounds]


def set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets; 0 for an empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)))
    return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def may_miss(n: np.ndarray, percent: int) -> np.ndarray:
    """N-grams of a set of n that a set similar to it may lack."""
    return n - (n * percent + 99) // 100


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                grams, bounds = ngram_sets(part, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(np.diff(bounds)),
                     pa.array(set_keys(grams, bounds))], ["id", "n", "key"])
    return run


CELL = "part int, block long, grams binary, owners binary, heads binary"


def _cells(size: int, parts: int):
    """Each block's n-grams, 48 bits of them, by fragment, with the sets that own them.

    A block's list of sets goes with the cell of one fragment.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        block = TaskContext.get().partitionId() << 32

        def sent() -> pa.RecordBatch:
            keys, counts, grams = (np.concatenate([x[i] for x in held]) for i in range(3))
            owners = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
            order = np.argsort(grams)
            grams, owners = grams[order], owners[order]
            cuts = np.searchsorted(grams, (np.arange(parts + 1, dtype=np.uint64) << np.uint64(48)) // np.uint64(parts))
            cuts[-1] = len(grams)
            rows = []
            for part in range(parts):
                head = pack(np.concatenate((keys, counts))) if part == block % parts else None
                if head or cuts[part + 1] > cuts[part]:
                    cut = slice(cuts[part], cuts[part + 1])
                    rows.append({"part": part, "block": block, "grams": pack_sorted(grams[cut]),
                                 "owners": pack(owners[cut]), "heads": head})
            held.clear()
            return pa.RecordBatch.from_pylist(rows, CELL_SCHEMA)

        total = 0
        for batch in batches:
            for part in slices(batch.column(0)):
                grams, bounds = ngram_sets(part, size)
                keys = set_keys(grams, bounds)
                keys, first = np.unique(keys, return_index=True)  # equal sets of a slice count once
                counts = np.diff(bounds)[first]
                mine = np.concatenate([grams[bounds[i] : bounds[i + 1]] for i in first])
                held.append((keys, counts, mine >> np.uint64(16)))
                total += len(mine)
                if total >= BLOCK_KEYS:
                    yield sent()
                    block, total = block + 1, 0
        if held:
            yield sent()
    return run


CELL_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("grams", pa.binary()),
                         ("owners", pa.binary()), ("heads", pa.binary())])


def _shared(cells: pa.Table) -> pa.Table:
    """Of one fragment, the n-grams that more than one set has, with the number of sets."""
    grams = [unpack_sorted(x, np.uint64) for x in cells["grams"].to_pylist()]
    every = np.sort(np.concatenate(grams))
    first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, int)
    times = np.diff(np.append(first, len(every)))
    common, times = every[first[times > 1]], times[times > 1]
    out = []
    for own, row in zip(grams, cells.select(["block", "owners", "heads"]).to_pylist(), strict=True):
        at = np.searchsorted(common, own)
        at[at == len(common)] = 0
        hit = common[at] == own if len(common) else np.zeros(len(own), bool)
        if hit.any() or row["heads"]:
            counts = np.minimum(times[at[hit]], 2**32 - 1).astype(np.uint32) if hit.any() else np.zeros(0, np.uint32)
            out.append({"block": row["block"], "grams": pack_sorted(own[hit]),
                        "owners": pack(unpack(row["owners"], np.uint32)[hit]), "times": pack(counts), "heads": row["heads"]})
    return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("grams", "owners", "times", "heads"))]))


def _probes(percent: int):
    def run(cells: pa.Table) -> pa.Table:
        """Of one block, the sets that may link with another, their shared n-grams and their probes."""
        whole = lambda c, kind, read: np.concatenate([read(x, kind) for x in cells[c].to_pylist()])
        grams, owners, times = whole("grams", np.uint64, unpack_sorted), whole("owners", np.uint32, unpack), whole("times", np.uint32, unpack)
        heads = unpack(next(x for x in cells["heads"].to_pylist() if x), np.int64)
        keys, counts = heads[: len(heads) // 2], heads[len(heads) // 2 :]
        order = np.lexsort((grams, times, owners))
        grams, owners = grams[order], owners[order]
        bounds = np.searchsorted(owners, np.arange(len(keys) + 1))
        probes = may_miss(counts, percent) + 1 - (counts - np.diff(bounds))
        out = [{"key": int(keys[i]), "n": int(counts[i]), "grams": np.sort(own := grams[bounds[i] : bounds[i + 1]]).tobytes(),
                "probes": own[: probes[i]].view(np.int64)} for i in np.flatnonzero((probes > 0) & (counts > 0))]
        return pa.Table.from_pylist(out, pa.schema([("key", pa.int64()), ("n", pa.int64()), ("grams", pa.binary()), ("probes", pa.list_(pa.int64()))]))
    return run


def _compare(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of one cluster: for each set, its links and the least set it is joined with."""
        group = group.sort_values("block", kind="stable")
        sets = [np.frombuffer(x, np.uint64) for x in group["grams"]]
        n, copies, block = group["n"].to_numpy(), group["copies"].to_numpy(), group["block"].to_numpy()
        names, ids = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        order = np.argsort(ids, kind="stable")
        ids, owners = ids[order], owners[order]
        overlap = np.zeros((len(sets), len(sets)), np.float64)
        for low in range(0, len(names), COLUMNS):
            cut = slice(*np.searchsorted(ids, (low, low + COLUMNS)))
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[owners[cut], ids[cut] - low] = 1
            overlap += has @ has.T
        linked = 100 * overlap >= percent * (n[:, None] + n[None, :] - overlap)
        np.fill_diagonal(linked, False)
        if group["left"].iloc[0] != group["right"].iloc[0]:
            linked &= block[:, None] != block[None, :]
        label = group["rep"].to_numpy().copy()
        while True:
            least = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            lower = np.minimum(label, least)
            if (lower == label).all():
                break
            label = lower
        some = linked.any(axis=1)
        return pd.DataFrame({"rep": group["rep"].to_numpy()[some], "other": label[some], "links": (linked @ copies)[some]})
    return run


def _meetings(near: DataFrame, percent: int) -> DataFrame:
    """For each set of a cluster, its block and the pairs of blocks in which it is compared.

    A large cluster is cut by size first. Linked sets differ in size by the factor
    100 / ``percent`` at most, so they are in the same band or in neighbouring ones.
    """
    step = max(math.log(100 / percent), 1e-6) * (1 + 1e-9)
    whole = near.groupBy("component").agg(F.count("*").alias("all"))
    near = near.join(whole, "component").withColumn("band", F.when(F.col("all") > BLOCK_SETS, F.floor(F.log("n") / step)).otherwise(F.lit(0)))
    beside = lambda by: F.coalesce(F.sum("blocks").over(Window.partitionBy("component").orderBy("band").rangeBetween(by, by)), F.lit(0))
    sizes = (near.groupBy("component", "band").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
             .select("component", "band", "blocks", beside(-1).alias("smaller"), beside(1).alias("larger")))
    name = lambda band, number: F.shiftleft(F.col("band") + band, 32) + number
    numbers = lambda count: F.filter(F.sequence(F.lit(0).cast("long"), F.col(count)), lambda i: i < F.col(count))
    pairs = F.concat(
        F.transform(numbers("blocks"), lambda i: F.struct(F.least("block", name(0, i)).alias("left"), F.greatest("block", name(0, i)).alias("right"))),
        F.transform(numbers("smaller"), lambda i: F.struct(name(-1, i).alias("left"), F.col("block").alias("right"))),
        F.transform(numbers("larger"), lambda i: F.struct(F.col("block").alias("left"), name(1, i).alias("right"))))
    return (near.join(sizes, ["component", "band"])
            .withColumn("block", name(0, F.pmod(F.xxhash64("rep"), F.col("blocks"))))
            .select("component", "rep", "n", "block", F.explode(pairs).alias("pair")))


def ngram_jaccard_join(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       size: int = 3, percent: int = 90) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of bytes other than space, tab and line ends, with A-Z in
    lower case. A set holds a text's distinct runs of ``size`` words, or all
    its words as one run if there are fewer. IDs are of type long.

    Returns one row per row of ``docs``: the ID, ``n_shingles`` (size of the
    set), ``component_id`` (the smallest ID reachable by links, its own
    included) and ``n_links`` (documents linked directly). Null, empty and
    blank texts have an empty set and link with nothing. Rows that share an ID
    are documents of their own. A null ID is kept, but never names a component
    that has another. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    own = materialize(docs.mapInArrow(_describe(size), "id long, n long, key long"), "sets")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (docs.select("text").mapInArrow(_cells(size, parts), CELL)
             .groupBy("part").applyInArrow(_shared, "block long, grams binary, owners binary, times binary, heads binary")
             .groupBy("block").applyInArrow(_probes(percent), "key long, n long, grams binary, probes array<long>"))
    groups = own.where("n > 0").groupBy("key").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    sets = materialize(found.dropDuplicates(["key"]).join(groups.where("rep is not null"), "key"), "near-sets")

    probes = sets.select("rep", F.explode("probes").alias("probe"))
    least = probes.groupBy("probe").agg(F.min("rep").alias("least"), F.max("rep").alias("most")).where("least < most")
    near = connected_components(probes.join(least, "probe").select("rep", "least"))
    blocks = (sets.drop("probes", "key", "n").join(_meetings(near.withColumnRenamed("node", "rep").join(sets.select("rep", "n"), "rep"), percent), "rep")
              .select("component", "pair.left", "pair.right", "block", "rep", "n", "copies", "grams"))
    links = materialize(blocks.groupBy("component", "left", "right")
                        .applyInPandas(_compare(percent), "rep long, other long, links long"), "set-links")
    joined = connected_components(links.select("rep", "other")).withColumnRenamed("node", "rep")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = (groups.join(counts, "rep", "left").join(joined, "rep", "left")
              .select("key", F.coalesce("component", "rep").alias("component"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    return (own.join(groups, (own["key"] == groups["key"]) & (own["n"] > 0), "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))
