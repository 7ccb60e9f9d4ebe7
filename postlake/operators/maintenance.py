"""Lake maintenance over an object listing: storage statistics, retention and
cold-storage labels.

All three work on a listing table (``object_key, bucket, size_bytes,
last_modified, storage_class``), one row per object, so they scale with the
listing as ordinary aggregates. Nothing here moves or removes objects: the
retention job reports candidates and hands them to a caller-supplied deleter
only when ``dry_run`` is false.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postlake.functions.times import utc_instant

DEFAULT_NOW = dt.datetime(2026, 7, 1, 0, 0, 0)
MB = 1024.0 ** 2
GB = 1024.0 ** 3


def _instant(now: dt.datetime | str) -> Column:
    """A UTC instant literal (naive datetimes and text are read as UTC)."""
    return utc_instant(now)


def storage_stats(objects: DataFrame, prefix: str = "tweets/") -> DataFrame:
    """Per bucket: objects under ``prefix`` (folder markers included) and their
    size in bytes, MB and GB (base 1024). Buckets without matches show zeros."""
    hit = F.col("object_key").startswith(prefix) if prefix else F.lit(True)
    agg = objects.groupBy("bucket").agg(
        F.count_if(hit).cast("long").alias("object_count"),
        F.coalesce(F.sum(F.when(hit, F.col("size_bytes"))), F.lit(0)).cast("long")
        .alias("total_size_bytes"))
    return agg.select("bucket", "object_count", "total_size_bytes",
                      (F.col("total_size_bytes") / MB).alias("total_size_mb"),
                      (F.col("total_size_bytes") / GB).alias("total_size_gb"))


def _expired(now: dt.datetime | str, days_to_keep: int, prefix: str) -> Column:
    cutoff = _instant(now) - F.make_dt_interval(F.lit(int(days_to_keep)))
    under = F.col("object_key").startswith(prefix) if prefix else F.lit(True)
    return under & (F.col("last_modified") < cutoff)


def retention_candidates(objects: DataFrame, now: dt.datetime | str = DEFAULT_NOW,
                         days_to_keep: int = 30, prefix: str = "") -> DataFrame:
    """Objects under ``prefix`` last modified strictly before ``now - days_to_keep``."""
    return objects.filter(_expired(now, days_to_keep, prefix))


def retention_cleanup(objects: DataFrame, now: dt.datetime | str = DEFAULT_NOW,
                      days_to_keep: int = 30, prefix: str = "", dry_run: bool = True,
                      deleter: Callable[[Iterable[Row]], None] | None = None) -> DataFrame:
    """Per bucket: candidate count and bytes, and what was deleted.

    With ``dry_run`` false the candidates (``bucket, object_key``) are passed,
    partition by partition on the executors, to ``deleter``; keys outside
    ``prefix`` never reach it. The deleted figures equal the candidate figures
    then, and are 0 in a dry run.
    """
    if not dry_run:
        if deleter is None:
            raise ValueError("a deleter is required when dry_run is false")
        (retention_candidates(objects, now, days_to_keep, prefix)
         .select("bucket", "object_key").foreachPartition(deleter))
    cand = _expired(now, days_to_keep, prefix)
    agg = objects.groupBy("bucket").agg(
        F.count_if(cand).cast("long").alias("candidate_count"),
        F.coalesce(F.sum(F.when(cand, F.col("size_bytes"))), F.lit(0)).cast("long")
        .alias("candidate_bytes"))
    factor = F.lit(0 if dry_run else 1)
    return agg.select(
        "bucket", "candidate_count", "candidate_bytes",
        (F.col("candidate_count") * factor).cast("long").alias("deleted_count"),
        (F.col("candidate_bytes") * factor).cast("long").alias("deleted_bytes"),
        (F.col("candidate_bytes") * factor / MB).alias("deleted_size_mb"),
        F.lit(bool(dry_run)).alias("dry_run"))


def archive_plan(objects: DataFrame, now: dt.datetime | str = DEFAULT_NOW,
                 age_days: int = 90) -> DataFrame:
    """Label each object ``archive`` once it is ``age_days`` old and not yet in
    GLACIER, else ``keep``. Age is whole days, rounded down."""
    age = F.floor((F.unix_micros(_instant(now)) - F.unix_micros("last_modified"))
                  / F.lit(86_400_000_000)).cast("long")
    return objects.select(
        "object_key", "bucket", "storage_class", age.alias("age_days"),
        F.when((age >= age_days) & (F.col("storage_class") != "GLACIER"), "archive")
        .otherwise("keep").alias("action"))


# Reference SQL (DuckDB) for the defaults: prefix 'tweets/', now 2026-07-01, 30 and 90 days.

STORAGE_STATS_SQL = """
SELECT bucket, count(*) FILTER (WHERE starts_with(object_key, 'tweets/')) AS object_count,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE starts_with(object_key, 'tweets/')), 0) AS BIGINT)
         AS total_size_bytes,
       coalesce(sum(size_bytes) FILTER (WHERE starts_with(object_key, 'tweets/')), 0) / 1048576.0
         AS total_size_mb,
       coalesce(sum(size_bytes) FILTER (WHERE starts_with(object_key, 'tweets/')), 0) / 1073741824.0
         AS total_size_gb
FROM lake_objects GROUP BY bucket
"""

RETENTION_CLEANUP_SQL = """
SELECT bucket,
       count(*) FILTER (WHERE last_modified < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY)
         AS candidate_count,
       CAST(coalesce(sum(size_bytes) FILTER (
         WHERE last_modified < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY), 0) AS BIGINT)
         AS candidate_bytes,
       CAST(0 AS BIGINT) AS deleted_count, CAST(0 AS BIGINT) AS deleted_bytes,
       0.0 AS deleted_size_mb, true AS dry_run
FROM lake_objects GROUP BY bucket
"""

ARCHIVE_PLAN_SQL = """
SELECT object_key, bucket, storage_class,
       (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_modified)) // 86400000000
         AS age_days,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_modified))
                 // 86400000000 >= 90 AND storage_class <> 'GLACIER' THEN 'archive' ELSE 'keep' END AS action
FROM lake_objects
"""
