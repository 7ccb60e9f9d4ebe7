"""Streaming jobs give the batch results however the stream is split and restarted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from postlake.plans import catalog as Q
from postlake.sources import tables as T
from postlake.streaming import jobs as ST


def _split(df, key, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one folder write each."""
    with_part = df.withColumn("_p", F.pmod(F.xxhash64(key), F.lit(parts)))
    for p in range(parts):
        with_part.filter(F.col("_p") == p).drop("_p").coalesce(1) \
            .write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_volume_stream_counts_late_rows(spark, sf001, scratch):
    posts = T.processed_posts(spark, sf001)
    src = f"{scratch}/posts"
    _split(posts, "batch_id", src, 4)
    out, ckpt = f"{scratch}/volume", f"{scratch}/ckpt"
    ST.start_daily_volume(ST.posts_stream(spark, src, 1), out, ckpt)
    ST.start_daily_volume(ST.posts_stream(spark, src, 1), out, ckpt)  # a restart adds nothing
    got = ST.read_daily_volume(spark, out)
    want = Q.tweet_volume(posts)
    assert _rows(got, ["tweet_date", "tweet_count"]) == _rows(want, ["tweet_date", "tweet_count"])
