"""Keep a current table with one row per post ID and its latest counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.loads import LOAD_ID, add_load, current_rows
from postlake.schema import COUNTERS, STORED, STORED_COLUMNS
from postlake.session import materialize, path_exists


def merge_latest_posts(current: DataFrame | None, updates: DataFrame, columns: list[str] = STORED_COLUMNS,
                       parts: int | None = None) -> DataFrame:
    """Upsert ``updates`` into ``current``: one row per ``tweet_id``.

    The winning rows of a post are those with the greatest
    ``(batch_datetime, batch_id)``; each counter is the largest among the
    winners and the other columns come from one winner. This is a single
    aggregation keyed by ``tweet_id`` (``max`` over structs led by the batch
    stamp), so it combines map-side, does not depend on input order, and
    merging the same rows again changes nothing. ``columns`` may name more than
    the stored columns, if both tables have them.

    With ``parts``, the result also has each post's ``part`` and the posts of a
    part lie together, ready to be written by part: rows move once, not once to
    merge and once more to write.
    """
    others = [c for c in columns if c not in [*COUNTERS, "tweet_id"]]
    rows = updates.select(*columns)
    if current is not None:
        rows = current.select(*columns).unionByName(rows)
    stamp = [F.col("batch_datetime").alias("_bdt"), F.col("batch_id").alias("_bid")]
    aggs = [F.max(F.struct(*stamp, F.col(c).alias("v"))).alias(f"_{c}") for c in COUNTERS]
    aggs.append(F.max(F.struct(*stamp, *[F.col(c) for c in others])).alias("_w"))
    keys = ["tweet_id"]
    if parts:
        rows, keys = with_part(rows, parts).repartition(PART), [PART, "tweet_id"]
    merged = rows.groupBy(*keys).agg(*aggs)
    out = {"tweet_id": F.col("tweet_id")}
    out.update({c: F.col(f"_{c}.v") for c in COUNTERS})
    out.update({c: F.col(f"_w.{c}") for c in others})
    return merged.select(*[out[c].alias(c) for c in columns], *keys[:-1])


# Posts are dealt over this many parts of the current table; a stored table depends on it.
PARTS = 256
PART = "part"


def with_part(rows: DataFrame, parts: int = PARTS) -> DataFrame:
    """Posts with the part of the table that each belongs to."""
    return rows.withColumn(PART, F.pmod(F.xxhash64("tweet_id"), F.lit(parts)).cast("int"))


def read_latest_posts(spark: SparkSession, path: str) -> DataFrame:
    """The current table that :func:`upsert_latest_posts` keeps at ``path``; empty if there is none."""
    return _read_parts(spark, path).select(*STORED_COLUMNS)


def _read_parts(spark: SparkSession, path: str, parts: list[int] | None = None) -> DataFrame:
    """The current table with its ``part``, or only the folders of some parts."""
    part = T.StructField(PART, T.IntegerType())
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType([*STORED.fields, part]))
    rows = spark.read.schema(T.StructType([*STORED.fields, T.StructField(LOAD_ID, T.StringType()), part])).parquet(path)
    if parts is not None:
        rows = rows.where(F.col(PART).isin(parts))
    return current_rows(rows, path, PART)


def _digests(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Per part, its number of rows and a hash of them all; a row occurs once."""
    found = rows.groupBy(PART).agg(F.count("*"), F.bit_xor(F.xxhash64(*STORED_COLUMNS))).collect()
    return {part: (n, digest) for part, n, digest in found}


def upsert_latest_posts(updates: DataFrame, path: str) -> None:
    """Merge ``updates`` into the current table at ``path``.

    Only the parts that the updates fall in are read and merged, and only
    those that hold a changed post are written; the same updates again write
    nothing.
    """
    updates = with_part(updates)
    touched = [r[0] for r in updates.select(PART).distinct().collect()]
    current = _read_parts(updates.sparkSession, path, touched)
    merged = materialize(with_part(merge_latest_posts(current, updates)), "merged-posts")
    before = _digests(current)
    parts = [part for part, digest in _digests(merged).items() if digest != before.get(part)]
    if parts:
        add_load(merged.where(F.col(PART).isin(parts)).hint("rebalance", PART), path, PART, [PART])


# Reference SQL (DuckDB) for the fixed part of the merge: each post's latest batch
# stamp and its counters at their maximum. The other columns may come from any
# row of the latest batch, so only these columns are compared.
MERGE_LATEST_COLUMNS = ["tweet_id", "like_count", "retweet_count", "reply_count", "quote_count",
                        "batch_id", "batch_datetime"]
MERGE_LATEST_POSTS_SQL = """
WITH w AS (
  SELECT *, rank() OVER (PARTITION BY tweet_id ORDER BY batch_datetime DESC, batch_id DESC) AS rk
  FROM processed_posts)
SELECT tweet_id, max(username) AS username, max(user_id) AS user_id, max(text) AS text,
       max(like_count) AS like_count, max(retweet_count) AS retweet_count,
       max(reply_count) AS reply_count, max(quote_count) AS quote_count,
       max(hashtags) AS hashtags, max(lang) AS lang, max(created_at) AS created_at,
       max(batch_id) AS batch_id, max(batch_datetime) AS batch_datetime,
       max(year) AS year, max(month) AS month, max(day) AS day
FROM w WHERE rk = 1 GROUP BY tweet_id
"""
