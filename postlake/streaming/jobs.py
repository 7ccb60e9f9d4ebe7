"""Streaming versions of the batch load, the quality report and the daily volume.

Progress lives in a checkpoint folder, so a stopped job resumes where it left
off. Outputs are added per micro-batch and keyed (by the batch of each landed
file, or the epoch), so a micro-batch replayed after a failure takes the place
of its own output instead of adding a copy (see :mod:`postlake.loads`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions import metrics as M
from postlake.loads import LOAD_ID, add_load, current_rows
from postlake.operators import quality as QY
from postlake.plans import pipelines as PL
from postlake.schema import FLAT, LANDED_FILES, STORED
from postlake.session import path_exists
from postlake.sinks import lake as SK


def landed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed-file rows (``raw_key, bucket, landed_at, body``) streamed from
    Parquet files at ``source`` (a folder or glob), oldest files first."""
    reader = spark.readStream.schema(LANDED_FILES).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(source)


def posts_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STORED)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(source)


def _run(query, available_now: bool):
    if available_now:
        query.awaitTermination()
    return query


def start_quality_report(stream: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True):
    """Append each micro-batch's quality report rows to ``out_path``.

    A replayed epoch replaces its own rows; with the checkpoint, no file is
    reported twice or skipped across restarts.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        add_load(QY.quality_report(batch).withColumn("epoch", F.lit(int(epoch))), out_path, "epoch")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def read_quality_report(spark: SparkSession, out_path: str) -> DataFrame:
    shape = QY.quality_report(spark.createDataFrame([], LANDED_FILES)).schema
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], shape)
    stored = T.StructType([*shape.fields, T.StructField("epoch", T.IntegerType()),
                           T.StructField(LOAD_ID, T.StringType())])
    return current_rows(spark.read.schema(stored).parquet(out_path), out_path, "epoch").select(*shape.names)


def start_daily_volume(stream: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True):
    """Keep posts per post date in a state store; after every micro-batch the
    complete (calendar-sized) result is added to ``out_path``, where
    :func:`read_daily_volume` takes the newest. Late rows update their own,
    earlier date; nothing is dropped for lateness."""
    counts = (stream.groupBy(M.post_date().alias("tweet_date"))
              .agg(F.count("*").alias("tweet_count")))

    def write(batch: DataFrame, epoch: int) -> None:
        add_load(batch.withColumn("result", F.lit("daily volume")), out_path, "result", [LOAD_ID])

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def read_daily_volume(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest result of :func:`start_daily_volume`: ``tweet_date, tweet_count``."""
    shape = f"tweet_date string, tweet_count long, result string, {LOAD_ID} string"
    return current_rows(spark.read.schema(shape).parquet(out_path), out_path, "result").drop("result")


def start_incremental_load(stream: DataFrame, out_root: str, checkpoint: str,
                           min_rate: float = QY.DEFAULT_MIN_RATE, available_now: bool = True):
    """Run the batch load on each micro-batch of landed files.

    Per micro-batch: quality report per file, gate, flatten, flat re-check,
    dated Parquet and JSON copy, and the loaded rows (with ``raw_key`` and
    ``pos``) under ``loaded/``. Batch IDs derive from the file key, so a
    replayed micro-batch replaces the same batches. A late file lands in the
    partition of its own batch time.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        checks = PL.store_checks(PL.gated_checks(batch, min_rate))
        add_load(PL.report_of(checks).withColumn("epoch", F.lit(int(epoch))),
                 f"{out_root}/reports/quality_report", "epoch")
        flat = SK.stage_by_date(PL.flat_of_stored(checks))
        if flat.isEmpty():
            return
        SK.write_dated_copies(flat, out_root)
        add_load(flat, f"{out_root}/loaded", "batch_id", [SK.BATCH_DATE])

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def read_loaded(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows loaded by :func:`start_incremental_load`: ``raw_key, pos`` and the 13 flat columns."""
    schema = T.StructType([T.StructField("raw_key", T.StringType()),
                           T.StructField("pos", T.IntegerType()), *FLAT.fields])
    path = f"{out_root}/loaded"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(LOAD_ID, T.StringType())])
    return current_rows(spark.read.schema(stored).parquet(path), path).select(*schema.names)
