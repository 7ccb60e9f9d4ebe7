"""The engagement forecast on the stored posts and on made-up ones."""

from __future__ import annotations

import math
from statistics import mean, median

from pyspark.sql import functions as F

from postlake import jobs
from postlake.operators.merge import merge_latest_posts
from postlake.plans import forecast as FC
from postlake.sources.tables import processed_posts

from .builders import posts


def test_forecast_beats_the_median(spark, sf001):
    got = jobs.engagement_forecast(spark, sf001).collect()
    known = merge_latest_posts(None, processed_posts(spark, sf001)).select(
        (F.col("batch_datetime") < FC.SPLIT).alias("early"), F.expr("like_count + retweet_count + reply_count + quote_count").alias("eng")).collect()
    assert len(got) == sum(not r["early"] for r in known)
    assert all(math.isfinite(r["predicted_engagement"]) and r["predicted_engagement"] >= 0 for r in got)
    middle = math.log1p(median(r["eng"] for r in known if r["early"]))
    rows = [(math.log1p(r["engagement"]), math.log1p(r["predicted_engagement"])) for r in got if r["engagement"] >= 0]
    assert mean(abs(a - b) for a, b in rows) <= 0.9 * mean(abs(a - middle) for a, _ in rows)


def test_new_authors_get_a_forecast_and_counters_are_not_used(spark, scratch):
    old = [{"tweet_id": str(i), "user_id": str(i % 2), "like_count": 10 if i % 2 else 1000, "batch_datetime": "2026-05-01 00:00:00"} for i in range(40)]
    new = [{"tweet_id": u, "user_id": u, "like_count": n, "lang": None, "hashtags": None} for u, n in [("0", 5), ("1", 5), ("new", 99)]]
    got = {r[0]: r[2] for r in FC.engagement_forecast(posts(spark, old + new), f"{scratch}/model").collect()}
    assert got["0"] > got["new"] > got["1"]
    changed = [{**r, "like_count": 7} for r in new]
    assert {r[0]: r[2] for r in FC.forecast(posts(spark, changed), f"{scratch}/model").collect()} == got


def test_without_earlier_posts_the_forecast_is_zero(spark, scratch):
    assert [tuple(r) for r in FC.engagement_forecast(posts(spark, [{}]), f"{scratch}/model").collect()] == [("1000000000000000001", 0, 0.0)]
