"""Scores texts with a Katz backoff model of word pairs learnt from the same corpus.

Word and pair counts grow with the corpus, so they are never in one place.
Each task packs its documents into blocks. A block asks the tables, which are
partitioned by hash, for the counts of its distinct words, then of its
distinct pairs, and scores its documents from the answers:

* Counts r up to five are discounted as Good and Turing estimate; higher ones
  by a constant. P(w|v) = d(r) r / c(v) for a pair seen in training.
* Other words get what v's discounts leave, shared out in proportion to their
  own probability, so that P(.|v) sums to exactly 1 over all words. Training
  words are discounted too, and what they leave is the unknown word's share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import FOLDED_CODES, pack, pack_sorted, slices, span_hashes, unpack, unpack_sorted, words
from postlake.session import materialize

BLOCK_TOKENS = 1_500_000
END = np.uint64(0x5D3B1A7C9E2F4681)
"""Stands for the end of a text, and before its first word."""
DISCOUNTED = 5
SECOND_SHIFT = np.uint64(24)
"""A pair's second word goes by the upper 40 bits of its hash, enough to tell one word's followers apart."""


def _schema(**columns: pa.DataType) -> pa.Schema:
    return pa.schema(list(columns.items()))


BLOCKS = _schema(block=pa.int64(), ids=pa.list_(pa.int64()), held_out=pa.binary(), lengths=pa.binary(), words=pa.binary(), tokens=pa.binary())
CELLS = _schema(part=pa.int32(), block=pa.int64(), keys=pa.binary(), more=pa.binary(), weights=pa.binary(), times=pa.binary())
ANSWERS = _schema(block=pa.int64(), part=pa.int32(), counts=pa.binary(), stats=pa.binary(), uncovered=pa.binary(), tally=pa.list_(pa.int64()))


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{x.name} {names[x.type]}" for x in schema)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as positions in their block's sorted list of distinct words."""
    block, held = TaskContext.get().partitionId() << 32, []

    def sent() -> pa.RecordBatch:
        names, tokens = np.unique(np.concatenate([x[3] for x in held]), return_inverse=True)
        lengths, out = np.concatenate([x[2] for x in held]), np.concatenate([x[1] for x in held])
        ids = pa.chunked_array([x[0] for x in held]).to_pylist()
        held.clear()
        return pa.RecordBatch.from_pylist([{"block": block, "ids": ids, "held_out": pack(out), "lengths": pack(lengths),
                                            "words": pack_sorted(names), "tokens": pack(tokens.astype(np.uint32))}], BLOCKS)
    size = 0
    for batch in batches:
        out = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)
        for part in slices(batch.column(2)):
            starts, ends, rows = words(part)
            lengths = np.bincount(rows, minlength=part.rows) + 1
            tokens = np.full(len(starts) + part.rows, END)
            tokens[np.arange(len(starts)) + rows] = span_hashes(part.data, starts, ends, FOLDED_CODES)
            held.append((batch.column(0).slice(part.first, part.rows), out[part.first : part.last], lengths, tokens))
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield sent()
                block, size = block + 1, 0
    if held:
        yield sent()


def _training_times(row: dict, at: np.ndarray, n: int) -> np.ndarray:
    """How often each distinct thing occurs in a block's training documents; ``at`` has one per token."""
    seen = np.repeat(unpack(row["held_out"], np.uint8) == 0, unpack(row["lengths"], np.int64))
    return np.bincount(at[seen], minlength=n).astype(np.uint32)


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted keys pass from one of ``parts`` equal ranges to the next."""
    cuts = np.searchsorted(keys, np.array([(i << 64) // parts for i in range(parts)], np.uint64))
    return np.append(cuts, len(keys))


def _word_cells(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = unpack_sorted(row["words"], np.uint64)
                times = _training_times(row, unpack(row["tokens"], np.uint32), len(keys))
                cuts = _cuts(keys, parts)
                yield pa.RecordBatch.from_pylist(
                    [{"part": i, "block": row["block"], "keys": pack_sorted(keys[a:b]), "times": pack(times[a:b])}
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], CELLS)
    return run


def _tally(counts: np.ndarray) -> list[int]:
    """Things seen once, twice, ... , things seen at all, and their total."""
    counts = counts[counts > 0]
    return [*np.bincount(np.minimum(counts, DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2].tolist(),
            len(counts), int(counts.sum())]


def _summed(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(times), len(distinct)).astype(np.int64)


def _count_words(cells: pa.Table) -> pa.Table:
    """Of one range of words, the training counts that each block asked for."""
    rows = cells.to_pylist()
    keys = [unpack_sorted(x["keys"], np.uint64) for x in rows]
    distinct, counts = _summed(keys, [unpack(x["times"], np.uint32) for x in rows])
    out = [{"block": x["block"], "part": x["part"], "counts": pack(counts[np.searchsorted(distinct, k)])} for x, k in zip(rows, keys, strict=True)]
    out[0]["tally"] = _tally(counts)
    return pa.Table.from_pylist(out, ANSWERS)


class Discounts:
    """Good-Turing shares of each count that stay with what was seen."""

    def __init__(self, tally: list[int]):
        n, self.distinct, self.total = tally[: DISCOUNTED + 1], tally[-2], tally[-1]
        self.constant = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        self.keep = np.array([0, *(self._good_turing(n, r) for r in range(1, DISCOUNTED + 1))])
        self.left = self.leaves(np.array(n[:DISCOUNTED]), self.distinct) / self.total if self.total else 1.0

    def _good_turing(self, n: list[int], r: int) -> float:
        """As Katz sets it; the constant discount where the counts are too few for his to be sound."""
        spare = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0] if n[0] else 1
        if spare < 1 and n[r - 1]:
            kept = ((r + 1) * n[r] / n[r - 1] / r - spare) / (1 - spare)
            if 0 < kept < 1:
                return kept
        return 1 - self.constant / r

    def leaves(self, few: np.ndarray, distinct: np.ndarray) -> np.ndarray:
        """What discounts take from things of which ``few`` were seen once, twice, ..., and ``distinct`` at all."""
        return few @ (np.arange(1, DISCOUNTED + 1) * (1 - self.keep[1:])) + (distinct - few.sum(axis=-1)) * self.constant

    def mass(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return np.where(counts > DISCOUNTED, counts - self.constant, counts * self.keep[np.minimum(counts, DISCOUNTED)])


def _pairs(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct pairs, by first then second word, and each token's pair."""
    tokens = unpack(row["tokens"], np.uint32).astype(np.uint64)
    lengths = unpack(row["lengths"], np.int64)
    before = np.concatenate((tokens[-1:], tokens[:-1]))  # a block ends with an end, and so does each text
    assert (tokens[np.cumsum(lengths) - 1] == tokens[-1]).all()
    return np.unique((before << np.uint64(32)) | tokens, return_inverse=True)


def _in_order(answers: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([unpack(x, kind) for x in answers.sort_by("part")[column].to_pylist()])


def _pair_cells(parts: int):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        names, counts = unpack_sorted(row["words"], np.uint64), _in_order(answers, "counts", np.int64)
        pairs, at = _pairs(row)
        first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(2**32 - 1)).astype(np.int64)
        times, cuts = _training_times(row, at, len(pairs)), _cuts(names[first], parts)
        return pa.Table.from_pylist(
            [{"part": i, "block": row["block"], "keys": pack_sorted(names[first[a:b]]), "more": pack(names[second[a:b]] >> SECOND_SHIFT),
              "weights": pack(counts[second[a:b]]), "times": pack(times[a:b])} for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], CELLS)
    return run


def _count_pairs(single: Discounts):
    """Of one range of first words: each pair's training count, and per first word the followers'
    counts of counts, their total and what their own probabilities leave of 1."""
    def run(cells: pa.Table) -> pa.Table:
        rows = cells.to_pylist()
        kind = np.dtype([("first", np.uint64), ("second", np.uint64)])
        keys, weights = [], []
        for x in rows:
            pair = np.zeros(len(k := unpack_sorted(x["keys"], np.uint64)), kind)
            pair["first"], pair["second"] = k, unpack(x["more"], np.uint64)
            keys.append(pair)
            weights.append(unpack(x["weights"], np.int64))
        every, times = np.concatenate(keys), np.concatenate([unpack(x["times"], np.uint32) for x in rows])
        order = np.lexsort((every["second"], every["first"]))
        every = every[order]
        fresh = np.concatenate(([True], every[1:] != every[:-1]))
        at = np.empty(len(order), np.int64)
        at[order] = np.cumsum(fresh) - 1
        counts = np.bincount(at, times).astype(np.int64)
        own = np.concatenate(weights)[order][fresh]
        firsts, of = np.unique(every["first"][fresh], return_inverse=True)
        seen = counts > 0
        stats = np.stack([*(np.bincount(of[counts == r], minlength=len(firsts)) for r in range(1, DISCOUNTED + 1)),
                          np.bincount(of[seen], minlength=len(firsts)), np.bincount(of, counts, len(firsts))], axis=1).astype(np.int64)
        uncovered = (1 - np.bincount(of[seen], single.mass(own[seen]) / max(1, single.total), len(firsts))).astype(np.float32)
        out, low = [], 0
        for x, pair in zip(rows, keys, strict=True):
            mine = np.searchsorted(firsts, np.unique(pair["first"]))
            out.append({"block": x["block"], "part": x["part"], "counts": pack(counts[at[low : low + len(pair)]].astype(np.uint32)),
                        "stats": pack(stats[mine].T.ravel()), "uncovered": pack(uncovered[mine])})
            low += len(pair)
        out[0]["tally"] = _tally(counts)
        return pa.Table.from_pylist(out, ANSWERS)
    return run


SCORES = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(single: Discounts, double: Discounts):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        of_words = pc.is_null(answers["stats"])
        own = _in_order(answers.filter(of_words), "counts", np.int64)
        answers = answers.filter(pc.invert(of_words))
        pair_counts, uncovered = _in_order(answers, "counts", np.uint32), _in_order(answers, "uncovered", np.float32).astype(float)
        stats = np.concatenate([unpack(x, np.int64).reshape(DISCOUNTED + 2, -1).T for x in answers.sort_by("part")["stats"].to_pylist()])
        pairs, at = _pairs(row)
        firsts, of = np.unique(pairs >> np.uint64(32), return_inverse=True)
        second = (pairs & np.uint64(2**32 - 1)).astype(np.int64)

        alone = np.where(own > 0, single.mass(own) / max(1, single.total), single.left)
        few, distinct, total = stats[:, :DISCOUNTED], stats[:, -2], stats[:, -1]
        left = double.leaves(few, distinct) / np.maximum(1, total)
        share = np.where(total > 0, left / np.maximum(uncovered, 1e-30), 1)
        p = np.where(pair_counts > 0, double.mass(pair_counts.astype(np.int64)) / np.maximum(1, total)[of], share[of] * alone[second])

        tokens, lengths = unpack(row["tokens"], np.uint32), unpack(row["lengths"], np.int64)
        begins = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        base = np.log10((own + 1) / (single.total + single.distinct + 1))
        return pa.table({"id": pa.array(row["ids"], pa.int64()), "held_out": unpack(row["held_out"], np.uint8) == 1, "n_tokens": lengths,
                         "n_known": np.add.reduceat((own > 0).astype(np.int64)[tokens], begins),
                         "train_tokens": np.full(len(lengths), single.total), "base_score": np.add.reduceat(base[tokens], begins),
                         "score": np.add.reduceat(np.log10(p)[at], begins)})
    return run


def _totals(answers: DataFrame) -> list[int]:
    """Sum of the partitions' tallies."""
    sums = [F.coalesce(F.sum(F.col("tally")[i]), F.lit(0)) for i in range(DISCOUNTED + 3)]
    return list(answers.agg(*sums).first())


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", held_out_column: str = "held_out") -> DataFrame:
    """Score every text with the model learnt from the rows that are not held out.

    Tokens are words, runs of bytes other than space, tab and line ends with
    A-Z in lower case, then one end per text. Returns one row per row of
    ``docs``: the ID (long), ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that training has), ``train_tokens`` (N), ``base_score`` (add-one log10
    probability under single words) and ``score`` (log10 probability under the
    Katz model). Null texts are empty: they have an end only. A null
    ``held_out`` counts as false. If all rows are held out, every word is
    unknown. Other columns are ignored; an empty table gives no rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(held_out_column), F.lit(False)).alias("held_out"),
                       F.col(text_column).cast("string").alias("text"))
    blocks = materialize(docs.mapInArrow(_to_blocks, _ddl(BLOCKS)), "blocks")
    of_words = materialize(blocks.mapInArrow(_word_cells(parts), _ddl(CELLS))
                           .groupBy("part").applyInArrow(_count_words, _ddl(ANSWERS)), "word-counts")
    single = Discounts(_totals(of_words))
    of_pairs = materialize(blocks.groupBy("block").cogroup(of_words.groupBy("block")).applyInArrow(_pair_cells(parts), _ddl(CELLS))
                           .groupBy("part").applyInArrow(_count_pairs(single), _ddl(ANSWERS)), "pair-counts")
    double = Discounts(_totals(of_pairs))
    return (blocks.groupBy("block").cogroup(of_words.union(of_pairs).groupBy("block"))
            .applyInArrow(_score(single, double), SCORES).withColumnRenamed("id", id_column))
