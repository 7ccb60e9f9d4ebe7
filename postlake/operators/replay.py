"""Seeded stand-in batches from stored raw records: sampling and replay.

Randomness comes from hashing ``(seed, raw_key, pos)``, so results are
reproducible and independent of partitioning, and no state is shared between
tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import utc_instant, utc_text
from postlake.schema import COUNTERS

# Counter values used when a record lacks a counter: likes, retweets, replies, quotes.
REPLAY_DEFAULTS = {"like_count": 1000, "retweet_count": 200, "reply_count": 50, "quote_count": 20}
FACTOR_LOW, FACTOR_HIGH = 0.9, 1.2
MAX_MINUTES = 1440

_UNIT = float(2 ** 53)


def _uniform(seed: int, salt: str) -> Column:
    """A reproducible uniform value in [0, 1) per record."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col("raw_key"), F.col("pos"))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def sample_batch(records: DataFrame, count: int = 20, seed: int = 0) -> DataFrame:
    """``min(count, n)`` distinct records drawn without replacement.

    Each record gets a seeded hash key and the ``count`` smallest keys win:
    a top-k that keeps ``count`` rows per partition, never the whole input.
    """
    key = F.xxhash64(F.lit(int(seed)), F.col("raw_key"), F.col("pos"))
    return (records.select("raw_key", "pos", F.to_json("rec").alias("record"), key.alias("_k"))
            .orderBy("_k", "raw_key", "pos").limit(int(count)).drop("_k"))


def replay_records(normalized: DataFrame, base_time: dt.datetime | str, seed: int = 0) -> DataFrame:
    """Re-time each record to 1..1440 minutes plus 0..59 seconds before
    ``base_time`` and scale its counters by one factor in [0.9, 1.2); a missing
    counter takes its default before scaling."""
    base = utc_instant(base_time)
    minutes = (F.floor(_uniform(seed, "minutes") * MAX_MINUTES) + 1).cast("int")
    seconds = F.floor(_uniform(seed, "seconds") * 60).cast("int")
    when = base - F.make_dt_interval(F.lit(0), F.lit(0), minutes, seconds)
    factor = F.lit(FACTOR_LOW) + _uniform(seed, "factor") * F.lit(FACTOR_HIGH - FACTOR_LOW)
    metrics = F.struct(*[
        F.floor(F.coalesce(F.col(f"public_metrics.{c}"), F.lit(REPLAY_DEFAULTS[c])) * factor)
        .cast("long").alias(c) for c in COUNTERS])
    return normalized.select(
        "raw_key", "pos", "id", "text",
        utc_text(when, "yyyy-MM-dd'T'HH:mm:ss'.000Z'").alias("created_at"),
        "author_id", "username", "lang", metrics.alias("public_metrics"), "hashtags")
