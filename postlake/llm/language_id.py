"""Language identification with bit-sliced Bloom filters of character n-grams.

Spark counts runs of four bytes per language. Each language's typical runs go
into one Bloom filter whose slots hold a bit per language, so that a single
look-up returns all languages that contain a run. The language with most hits,
after taking off those the filter gives by chance, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import Slice, mix, slices

UNKNOWN = "und"
LEAST_SHARE = 2e-6
"""A run is typical if it makes up this share of a language's runs, so a language has half a million at most."""
LEAST_RATIO = 0.25
"""... and if its share is at least this part of its share in the language that has it most."""
PLAIN = np.arange(256, dtype=np.uint32)
PLAIN[[i for i in range(128) if not chr(i).isalpha()]] = 32
ASCII_LETTERS = np.array([chr(i).isalpha() and i < 128 for i in range(256)])


def _runs(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Each row's runs of four bytes, signs and white space as spaces, and the row of each run."""
    letters = PLAIN[part.data]
    codes = (letters[:-3] << 24) | (letters[1:-2] << 16) | (letters[2:-1] << 8) | letters[3:] if len(letters) > 3 else letters[:0]
    rows = np.repeat(np.arange(part.rows), np.diff(part.offsets))
    inside = rows[: len(codes)] == rows[3:] if len(codes) else np.zeros(0, bool)
    return codes[inside], rows[: len(codes)][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: dict[str, int] = {}
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)

    for batch in batches:
        langs = np.array([names.setdefault(x, len(names)) for x in batch.column(0).to_pylist()], np.uint64)
        for part in slices(pc.utf8_lower(batch.column(1))):
            codes, rows = _runs(part)
            held.append(np.unique((langs[part.first : part.last][rows] << np.uint64(32)) | codes, return_counts=True))
        if len(held) > 64:
            held[:] = [merged()]
    if held:
        keys, times = merged()
        of = pa.array(list(names)).take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
        yield pa.RecordBatch.from_arrays([of, pa.array((keys & np.uint64(2**32 - 1)).astype(np.int64)), pa.array(times)], ["lang", "run", "times"])


class Filter(NamedTuple):
    langs: list[str]
    slots: np.ndarray  # one row of bits per slot, eight languages to a byte
    chance: np.ndarray  # hits per look-up that a language gets by chance
    typical: np.ndarray  # share of a language's own runs that are in the filter

    def places(self, runs: np.ndarray) -> list[np.ndarray]:
        keys = mix(runs.astype(np.uint64) + np.uint64(1))
        most = np.uint64(len(self.slots) - 1)
        return [(keys & most).astype(np.int64), ((keys >> np.uint64(32)) & most).astype(np.int64)]


def learn_languages(examples: DataFrame) -> Filter:
    """Fit the filter on a table of languages and texts, both never null."""
    found = examples.mapInArrow(_count, "lang string, run long, times long").groupBy("lang", "run").agg(F.sum("times").alias("times"))
    totals = found.groupBy("lang").agg(F.sum("times").alias("all"))
    found = found.join(totals, "lang").withColumn("share", F.col("times") / F.col("all"))
    top = found.groupBy("run").agg(F.max("share").alias("top"))
    table = (found.where(F.col("share") >= LEAST_SHARE).join(top, "run")
             .where(F.col("share") >= LEAST_RATIO * F.col("top")).select("lang", "run", "share").toArrow())
    langs = sorted(set(table["lang"].to_pylist()))
    of = pc.index_in(table["lang"], pa.array(langs, pa.string())).to_numpy()
    most = np.bincount(of, minlength=1).max() if langs else 0
    size = 1 << max(16, int(16 * most - 1).bit_length())
    model = Filter(langs, np.zeros((size, (len(langs) + 7) // 8), np.uint8), np.zeros(len(langs)), np.zeros(len(langs)))
    runs, shares = table["run"].to_numpy(), table["share"].to_numpy()
    for i in range(len(langs)):
        bit = np.uint8(1 << i % 8)
        for at in model.places(runs[of == i]):
            model.slots[at, i // 8] |= bit
        model.chance[i] = ((model.slots[:, i // 8] & bit) > 0).mean() ** 2
        model.typical[i] = shares[of == i].sum()
    return model


def _predict(model: Filter, part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the position of the best language and its share of the hits a text of that language gets."""
    runs, rows = _runs(part)
    bounds = np.searchsorted(rows, np.arange(part.rows + 1))
    first, second = model.places(runs)
    shares = np.zeros((part.rows, len(model.langs)))
    for byte in range(model.slots.shape[1]):
        column = np.ascontiguousarray(model.slots[:, byte])
        hits = column[first] & column[second]
        for i in range(8 * byte, min(8 * byte + 8, len(model.langs))):
            total = np.concatenate(([0], np.cumsum((hits >> np.uint8(i % 8)) & np.uint8(1), dtype=np.int64)))
            mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, np.diff(bounds))
            shares[:, i] = (mean - model.chance[i]) / (1 - model.chance[i]) / model.typical[i]
    best = shares.argmax(axis=1)
    return best, np.clip(shares[np.arange(part.rows), best], 0, 1)


def identify_language(docs: DataFrame, examples: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every text of ``docs`` from labelled ``examples`` (``lang``, ``text``).

    Returns one row per row of ``docs``: the ID, ``lang_pred`` (one of the
    languages of the examples) and ``score`` (0 to 1: hits of the winner as a
    share of what a text of that language gets). Null texts and texts without
    a letter are ``und`` with a score of 0, as is every text if there are no
    examples. Texts too short for a run, and ties, get the first language by
    name. Examples with a null language or text are left out. Other columns
    are ignored.
    """
    examples = examples.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(examples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(pc.utf8_lower(batch.column(1))):
                letters = np.concatenate(([0], np.cumsum(ASCII_LETTERS[part.data])))[part.offsets]
                known = np.diff(letters) > 0
                for i in np.flatnonzero(~known & (np.diff(part.offsets) > 0)):
                    known[i] = any(c.isalpha() for c in part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode("utf-8", "replace"))
                langs, score = np.full(part.rows, UNKNOWN, object), np.zeros(part.rows)
                if model.langs:
                    best, share = _predict(model, part)
                    langs[known], score[known] = np.array(model.langs, object)[best[known]], share[known]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), pa.array(langs, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    return (docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))
