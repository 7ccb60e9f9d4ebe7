"""Token files: the corpus as one stream of token IDs, stored as compressed byte planes.

A file set is a Parquet folder. Each row, a run, holds whole documents in
order of their IDs: an index (document IDs, token counts, the run's start in
its shard) and the tokens. These are cut into blocks of fixed size, and each
block is turned so that all lowest bytes come first, then the next ones. Every
such plane is compressed by itself with zstandard; planes of zeros take no
room. Reading the index alone doesn't touch the planes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.bpe import codec, read_tokenizer

BLOCK = 1 << 16
"""Token IDs in a block."""
RUN = 1 << 20
"""Token IDs after which a run of documents ends."""
RUNS = "shard int, run int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks array<array<binary>>"
LEVEL = 3


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of a block of unsigned 32-bit IDs, lowest first; empty where all bytes are 0."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.compress(p, LEVEL) if i == 0 or p.any() else b"" for i, p in enumerate(planes)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    first = np.frombuffer(zstandard.decompress(planes[0]), np.uint8)
    out = np.zeros((len(first), 4), np.uint8)
    out[:, 0] = first
    for i, plane in enumerate(planes[1:], 1):
        if plane:
            out[:, i] = np.frombuffer(zstandard.decompress(plane), np.uint8)
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                      tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode every text with the tokenizers library, add ``end_id``, and write the stream to a new folder.

    IDs are of type long; rows with a null ID come first, and rows that share
    one stand side by side. Null texts hold the end only. Texts are sorted
    across the cluster, one shard to a task; a shard starts where the one
    before it ends. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value, library=True)
        shard, number, start = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        held: list[bytes] = []

        def sent() -> pa.RecordBatch:
            stream = np.frombuffer(b"".join(held), "<u4")
            row = {"shard": shard, "run": number, "start": start, "n_tokens": len(stream), "doc_ids": ids.copy(),
                   "lengths": [len(x) // 4 for x in held], "blocks": [to_planes(stream[i : i + BLOCK]) for i in range(0, len(stream), BLOCK)]}
            ids.clear()
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("shard", pa.int32()), ("run", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.list_(pa.binary())))])
        size = 0
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                for doc, found in zip(part.column(0).to_pylist(), coder.encode(part.column(1).to_pylist()), strict=True):
                    ids.append(doc)
                    held.append(found + end)
                    size += len(held[-1]) // 4
                    if size >= RUN:
                        yield sent()
                        number, start, size = number + 1, start + size, 0
        if held:
            yield sent()

    (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
     .repartitionByRange(shards, "id").sortWithinPartitions("id")
     .mapInArrow(run, RUNS).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids_crc32`` and ``ids`` (array<int>).

    Without ``ids`` that column is left out. ``ids_crc32`` is the unsigned CRC-32 of the IDs as little-endian unsigned
    32-bit integers. An empty file set gives no rows.
    """
    runs = spark.read.schema(RUNS).parquet(path)
    # One row per shard: as many as there were tasks when the files were written.
    sizes = dict(sorted(map(tuple, runs.groupBy("shard").agg(F.sum("n_tokens")).collect())))
    before = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                stream = np.concatenate([from_planes(x) for x in row["blocks"]])
                stops = np.cumsum(row["lengths"])
                starts = stops - row["lengths"]
                columns = {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts + before[row["shard"]] + row["start"]),
                           "n_tokens": pa.array(row["lengths"], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(stream[a:b]) for a, b in zip(starts, stops)], pa.int64())}
                if ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, stops[-1]).astype(np.int32)), pa.array(stream.view("<i4")))
                yield pa.RecordBatch.from_pydict(columns)

    return runs.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids)
