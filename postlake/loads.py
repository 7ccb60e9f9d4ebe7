"""Tables that are only ever added to, read as if each load replaced the last.

A load writes its rows as new files, stamped with a ``load_id``, and then notes
in the small ``_loads`` table beside them which keys (batches, epochs) it holds.
Readers take each key's rows from its newest noted load. So a key written again
leaves one copy whatever its new date or size, a load that failed half way is
never seen, and no job removes files that another run wrote.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import path_exists

LOAD_ID = "load_id"
_NOTES = "_loads"
_NOTE_SCHEMA = "load_key string, newest string"
BATCH_KEY = "batch_id"
FEW_KEYS = 100_000
"""So many batches that were written again are sent to every task when a zone is read."""


def new_load_id() -> str:
    """An ID that sorts after those of all earlier loads."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def note_load(rows: DataFrame, path: str, load_id: str, key: str = BATCH_KEY) -> None:
    """Make the rows that load ``load_id`` wrote under ``path`` the current ones of their keys."""
    (rows.select(F.col(key).cast("string").alias("load_key")).distinct()
     .withColumn("newest", F.lit(load_id)).write.mode("append").parquet(f"{path}/{_NOTES}"))


def current_rows(rows: DataFrame, path: str, key: str = BATCH_KEY) -> DataFrame:
    """Of ``rows``, read from ``path`` with their ``load_id``, those of each key's newest load.

    A folder without notes was written by another tool and is returned whole.
    A zone may hold millions of batches, of which few were written again: then
    only those are looked up, and the rows stay where they are read.
    """
    spark = rows.sparkSession
    if not path_exists(spark, f"{path}/{_NOTES}"):
        return rows.drop(LOAD_ID)
    notes = spark.read.schema(_NOTE_SCHEMA).parquet(f"{path}/{_NOTES}")
    newest = notes.groupBy("load_key").agg(F.max("newest").alias("newest"), F.min("newest").alias("oldest"))
    same_key = F.col(key).cast("string").eqNullSafe(F.col("load_key"))
    if key == BATCH_KEY:
        replaced = newest.where(F.col("oldest") < F.col("newest"))
        if replaced.limit(FEW_KEYS + 1).count() <= FEW_KEYS:
            loads = notes.select(F.col("newest").alias(LOAD_ID)).distinct()
            return (rows.join(F.broadcast(loads), LOAD_ID, "left_semi")
                    .join(F.broadcast(replaced), same_key & (F.col(LOAD_ID) < F.col("newest")), "left_anti").drop(LOAD_ID))
    return rows.join(newest, same_key & (F.col(LOAD_ID) == F.col("newest")), "left_semi").drop(LOAD_ID)


def add_load(rows: DataFrame, path: str, key: str, partition_by: list[str] | None = None,
             noted: DataFrame | None = None) -> None:
    """Write ``rows`` as one load of Parquet files under ``path``.

    ``rows`` is read twice, the second time only for its keys: pass stored or
    persisted rows, or the keys themselves as ``noted``.
    """
    load_id = new_load_id()
    (rows.withColumn(LOAD_ID, F.lit(load_id)).write.mode("append")
     .partitionBy(*(partition_by or [])).parquet(path))
    note_load(rows if noted is None else noted, path, load_id, key)
