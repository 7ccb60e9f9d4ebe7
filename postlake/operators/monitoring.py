"""Source quality over time, and how long batches take from landing to storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import utc_text
from postlake.operators import quality as QY


def quality_trend(landed: DataFrame) -> DataFrame:
    """Per UTC day on which files landed: files, unreadable files, record counts and rates.

    ``valid_rate`` is the valid share of the day's records, ``duplicate_rate``
    the share of valid records that repeat an ID of their own file; each is
    null when there is nothing to divide by.
    """
    report = QY.report_from_checks(QY.file_checks(landed), extra=["landed_at"])
    day = F.to_date(utc_text(F.col("landed_at"), "yyyy-MM-dd")).alias("landed_date")
    sums = [F.sum(c).alias(c) for c in ["total_tweets", "valid_tweets", "duplicate_count"]]
    return (report.groupBy(day)
            .agg(F.count("*").alias("files"), F.count_if(~F.col("readable")).alias("unreadable_files"), *sums)
            .withColumn("valid_rate", F.expr("try_divide(valid_tweets, total_tweets)"))
            .withColumn("duplicate_rate", F.expr("try_divide(duplicate_count, valid_tweets)")))


def _seconds_since_landing(instant: str) -> Column:
    return (F.unix_micros(instant) - F.unix_micros("landed_at")) / F.lit(1e6)


def processing_lag(landed: DataFrame, handoffs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per distinct hand-off: seconds from the file's landing to the hand-off and
    to the first finished run, and the number of runs.

    Files without a hand-off have one row with a null ``batch_id``. A delay is
    null when one of its times is missing, so stuck batches are the null ones.
    """
    messages = handoffs.distinct().select("raw_key", "batch_id", "emitted_at")
    attempts = runs.groupBy("batch_id").agg(F.count("*").alias("attempts"), F.min("finished_at").alias("finished_at"))
    return (landed.select("raw_key", "landed_at").join(messages, "raw_key", "full")
            .join(attempts, "batch_id", "left")
            .select("raw_key", "batch_id", "landed_at",
                    _seconds_since_landing("emitted_at").alias("handoff_delay_seconds"),
                    _seconds_since_landing("finished_at").alias("processing_delay_seconds"),
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")))


# Reference SQL (DuckDB).
PROCESSING_LAG_SQL = """
WITH messages AS (SELECT DISTINCT * FROM handoffs),
     keys AS (SELECT raw_key, batch_id, emitted_at FROM messages
              UNION ALL
              SELECT raw_key, NULL, NULL FROM landed_files l
              WHERE NOT EXISTS (SELECT 1 FROM handoffs h WHERE h.raw_key = l.raw_key))
SELECT k.raw_key, k.batch_id, l.landed_at::TIMESTAMP AS landed_at,
       (epoch_us(k.emitted_at) - epoch_us(l.landed_at)) / 1e6 AS handoff_delay_seconds,
       ((SELECT epoch_us(min(finished_at)) FROM process_runs r WHERE r.batch_id = k.batch_id)
         - epoch_us(l.landed_at)) / 1e6 AS processing_delay_seconds,
       (SELECT count(*) FROM process_runs r WHERE r.batch_id = k.batch_id) AS attempts
FROM keys k LEFT JOIN landed_files l USING (raw_key)
"""
