"""Packs the many small files of a stored zone into few large ones per day.

The packed copy is a zone of its own, so nothing is removed and readers of the
old one are not disturbed. For every day it notes which source files went in.
A rerun packs only days whose files have changed since. Rows count once their
day is noted; what a failed run wrote is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.loads import LOAD_ID, add_load, current_rows
from postlake.schema import PARTITION_COLUMNS, STORED, STORED_COLUMNS
from postlake.session import materialize, path_exists
from postlake.sources.lake import read_partitioned

TARGET_FILE_BYTES = 128 * 1024 * 1024
STORED_ON = "stored_on"
_SOURCES = "_sources"


def _day() -> F.Column:
    return F.format_string("%04d-%02d-%02d", *PARTITION_COLUMNS)


def _source_days(spark: SparkSession, source: str) -> DataFrame:
    """Per day of the zone: the bytes of its files and a digest of their names and sizes."""
    files = (spark.read.schema(STORED).option("basePath", source).parquet(source)
             .select(_day().alias(STORED_ON), "_metadata.file_path", "_metadata.file_size").distinct())
    names = F.sha2(F.array_join(F.sort_array(F.collect_list(F.concat_ws(" ", "file_path", "file_size"))), "\n"), 256)
    return files.groupBy(STORED_ON).agg(F.sum("file_size").alias("bytes"), names.alias("files"))


def compact_zone(spark: SparkSession, source: str, target: str, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Pack the ``year=/month=/day=`` zone at ``source`` into the one at ``target``.

    A day that fits into a file of ``target_file_bytes`` gets one file, a
    larger one as many of about that size as it needs. Every stored row keeps
    its day and its values; rows that a later load of their batch replaced are
    left behind.
    """
    days = _source_days(spark, source)
    if path_exists(spark, f"{target}/{_SOURCES}"):
        packed = spark.read.parquet(f"{target}/{_SOURCES}").groupBy(STORED_ON).agg(F.max_by("files", "packed_at").alias("files"))
        days = days.join(packed, [STORED_ON, "files"], "left_anti")
    days = days.withColumn("pieces", F.ceil(F.col("bytes") / target_file_bytes).cast("int"))
    # One row per day of the calendar, so this window stays small.
    before = F.sum("pieces").over(Window.orderBy(STORED_ON)) - F.col("pieces")
    days = materialize(days.withColumn("first", before.cast("int")), "days-to-pack")
    files = days.agg(F.sum("pieces")).first()[0]
    if not files:
        return
    piece = F.col("first") + F.pmod(F.xxhash64("tweet_id", "batch_id"), F.col("pieces")).cast("int")
    rows = (read_partitioned(spark, source).withColumn(STORED_ON, _day())
            .join(days.select(STORED_ON, "pieces", "first"), STORED_ON).withColumn("piece", piece))
    text = {c: F.lpad(F.col(c).cast("string"), n, "0") for c, n in zip(PARTITION_COLUMNS, (4, 2, 2), strict=True)}
    packed = rows.repartitionById(files, F.col("piece")).drop("piece", "pieces", "first").withColumns(text)
    add_load(packed, target, STORED_ON, PARTITION_COLUMNS, noted=days)
    days.select(STORED_ON, "files", F.current_timestamp().alias("packed_at")).write.mode("append").parquet(f"{target}/{_SOURCES}")


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a zone that :func:`compact_zone` packed; empty if there is none."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], STORED)
    own = [T.StructField(c, T.StringType()) for c in (STORED_ON, LOAD_ID)]
    rows = spark.read.schema(T.StructType([*STORED.fields, *own])).option("basePath", target).parquet(target)
    return current_rows(rows, target, STORED_ON).select(*STORED_COLUMNS)
