"""Finds landed files that never reached the processed zone, and loads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators import flatten as FL
from postlake.operators import quality as QY
from postlake.operators import validate as VAL
from postlake.plans.pipelines import flat_recheck, gated_checks, valid_of_accepted
from postlake.schema import FLAT_COLUMNS
from postlake.session import materialize
from postlake.sinks import lake as SK


def finished_files(landed: DataFrame, handoffs: DataFrame, runs: DataFrame) -> DataFrame:
    """``raw_key`` of every file with a hand-off that has a valid row and a finished run.

    Only files with a finished run are opened. Batch IDs are compared exactly,
    so a hand-off whose stamp was rejected does not count.
    """
    ended = runs.where("finished_at IS NOT NULL").select("batch_id").distinct()
    checks = VAL.handoff_checks(handoffs.join(ended, "batch_id", "left_semi"), landed)
    return checks.where("valid_rows > 0").select("raw_key").distinct()


def backfill(landed: DataFrame, handoffs: DataFrame, runs: DataFrame, out_root: str,
             min_rate: float = QY.DEFAULT_MIN_RATE) -> DataFrame:
    """Validate, gate, flatten and load every landed file that is not finished.

    Returns one row per such file: ``raw_key``, ``handed_off`` (whether any
    hand-off names it), ``status`` (``success`` if rows were loaded, else
    ``failed``) and ``tweets_loaded``. Rows go to the processed zone by batch
    date, under the file's own batch stamp, so that a rerun leaves one copy. The
    files to load are written down first: what arrives meanwhile waits for the
    next run.
    """
    named = handoffs.select("raw_key").distinct().withColumn("handed_off", F.lit(True))
    missing = (landed.join(finished_files(landed, handoffs, runs), "raw_key", "left_anti").join(named, "raw_key", "left")
               .withColumn("handed_off", F.coalesce("handed_off", F.lit(False))))
    missing = materialize(missing, "unfinished-files")
    flat = FL.flat_from_valid(valid_of_accepted(gated_checks(missing, min_rate)))
    rows = materialize(flat_recheck(flat.select("raw_key", *FLAT_COLUMNS)), "recovered-posts")
    SK.write_partitioned(rows, out_root)
    loaded = rows.groupBy("raw_key").agg(F.count("*").alias("tweets_loaded"))
    return (missing.select("raw_key", "handed_off").join(loaded, "raw_key", "left")
            .select("raw_key", "handed_off", F.when(F.col("tweets_loaded") > 0, "success").otherwise("failed").alias("status"),
                    F.coalesce("tweets_loaded", F.lit(0)).cast("long").alias("tweets_loaded")))
