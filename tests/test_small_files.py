"""Zones of many small batches: few jobs, one file per batch, no helper files. All posts are made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from postlake.operators.erase import _cut_bodies
from postlake.operators.merge import merge_latest_posts
from postlake.schema import FLAT_COLUMNS
from postlake.streaming import jobs as ST

from .builders import landed, posts, record


def _rows(df):
    return sorted(map(tuple, df.select(*FLAT_COLUMNS).collect()), key=repr)


def _scattered(spark):
    """40 batches on 20 days, the rows of each in several partitions."""
    rows = [{"tweet_id": str(10**12 + i), "batch_id": f"{i % 40:032x}", "text": "é\n\"x\"", "lang": None if i % 3 else "",
             "batch_datetime": f"2026-06-{i % 20 + 1:02d} 06:00:00"} for i in range(160)]
    return posts(spark, rows).select(*FLAT_COLUMNS).repartition(4, "tweet_id")


def _files(root, ending):
    """Data files below ``root``; checksum files would show that each was made by way of Hadoop, with processes of its own."""
    assert not [f for f in glob.glob(f"{root}/**/batch=*/.*", recursive=True, include_hidden=True)]
    return glob.glob(f"{root}/**/batch=*/*.{ending}", recursive=True)


def _landed(spark):
    return landed(spark, {f"f{i}": [record(id=str(10**12 + i))] for i in range(3)})


def test_incremental_load_writes_small_files(spark, scratch):
    _landed(spark).coalesce(1).write.parquet(f"{scratch}/in")
    ST.start_incremental_load(ST.landed_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    assert len(_files(f"{scratch}/out/tweets", "parquet")) == ST.read_loaded(spark, f"{scratch}/out").count() == 3


def test_cut_bodies_reach_python_in_small_batches(spark):
    plan = spark.range(1).select(_cut_bodies(F.lit("[1, 2]"), F.array(F.lit(0))))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_merge_by_part_moves_rows_once(spark):
    table = posts(spark, [{"tweet_id": str(i % 7), "like_count": i, "batch_id": f"{i:032x}"} for i in range(20)])
    merged = merge_latest_posts(table, table, parts=4)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert _rows(merged) == _rows(merge_latest_posts(None, table))
