"""Quality over time, processing delays and the stored current table."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from postlake import jobs
from postlake.operators import merge as MG
from postlake.operators import monitoring as MO
from postlake.schema import HANDOFFS, LANDED_FILES, PROCESS_RUNS, STORED_COLUMNS
from postlake.sources import tables as T


def test_quality_trend_adds_up_the_file_reports(spark, sf001):
    landed = {r.raw_key: r.landed_at.date() for r in T.landed_files(spark, sf001).select("raw_key", "landed_at").collect()}
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in jobs.quality_report(spark, sf001).collect():
        found = [1, int(not r.readable), r.total_tweets, r.valid_tweets, r.duplicate_count]
        want[landed[r.raw_key]] = [a + b for a, b in zip(want[landed[r.raw_key]], found)]
    got = jobs.quality_trend(spark, sf001).collect()
    assert {r.landed_date: list(r[1:6]) for r in got} == want
    for r in got:
        assert r.valid_rate == (r.valid_tweets / r.total_tweets if r.total_tweets else None)
        assert r.duplicate_rate == (r.duplicate_count / r.valid_tweets if r.valid_tweets else None)


def test_processing_lag_of_stuck_and_unknown_batches(spark):
    t = dt.datetime(2026, 6, 1, 12)
    after = lambda s: t + dt.timedelta(seconds=s)
    landed = spark.createDataFrame([("a", "b", t, "[]"), ("alone", "b", t, "[]")], LANDED_FILES)
    sent = [("1", "b", "a", "", 1, after(1.5)), ("1", "b", "a", "", 1, after(1.5)),
            ("2", "b", "a", "", 1, after(-2)), ("3", "b", "gone", "", 1, t)]
    runs = [("r1", "1", 1, t, None), ("r2", "1", 2, t, after(9)), ("r3", "1", 3, t, after(7)), ("r4", "x", 1, t, t)]
    got = MO.processing_lag(landed, spark.createDataFrame(sent, HANDOFFS), spark.createDataFrame(runs, PROCESS_RUNS))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        ("a", "1", t, 1.5, 7.0, 3), ("a", "2", t, -2.0, None, 0),
        ("gone", "3", None, None, None, 0), ("alone", None, t, None, None, 0)], key=str)


def _files(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs)


def test_upsert_changes_only_what_is_new(spark, sf0001, scratch):
    posts, path = T.processed_posts(spark, sf0001), f"{scratch}/current"
    rows = lambda df: sorted(map(repr, df.select(*STORED_COLUMNS).collect()))
    MG.upsert_latest_posts(posts.where("month < 4"), path)
    MG.upsert_latest_posts(posts, path)
    assert rows(MG.read_latest_posts(spark, path)) == rows(MG.merge_latest_posts(None, posts))
    before = _files(path)
    MG.upsert_latest_posts(posts, path)
    assert _files(path) == before
    newer = posts.limit(1).withColumn("batch_datetime", F.lit("2027-01-01 00:00:00"))
    MG.upsert_latest_posts(newer, path)
    parts = {f.split("part=")[1].split("/")[0] for f in set(_files(path)) - set(before) if "part=" in f}
    assert len(parts) == 1
