"""The staged load, the backfill, packing, the audit and callers' own rules. Records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F
from postlake.operators.compact import compact_zone, read_compacted
from postlake.plans.backfill import backfill
from postlake.schema import  STORED_COLUMNS
from postlake.sinks.exports import export_csv

from .builders import metrics, posts

FEW_TAGS = {"few tags": lambda post: F.size(post["hashtags"]) <= 2}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files(root):
    return sorted(glob.glob(f"{root}/**/*.parquet", recursive=True))


def test_packing_gives_one_file_per_day_and_changes_no_row(spark, scratch):
    table = posts(spark, [{"tweet_id": str(i), "day": 1 + i % 3, "batch_id": str(i % 40), "hashtags": None if i % 5 else ""} for i in range(120)] + [{}, {}])
    source, target = f"{scratch}/processed", f"{scratch}/packed"
    table.repartition(20, "batch_id").write.partitionBy("year", "month", "day").parquet(source)
    compact_zone(spark, source, target)
    first = [f for f in _files(target) if "/year=" in f]
    assert len(first) == 3 and _rows(read_compacted(spark, target)) == _rows(table)
    compact_zone(spark, source, target)
    assert [f for f in _files(target) if "/year=" in f] == first
    posts(spark, [{"tweet_id": "new", "day": 2}]).write.mode("append").partitionBy("year", "month", "day").parquet(source)
    compact_zone(spark, source, target)
    assert len([f for f in _files(target) if "/year=" in f]) == 4
    assert _rows(read_compacted(spark, target)) == _rows(spark.read.parquet(source).select(*STORED_COLUMNS))
    compact_zone(spark, source, f"{scratch}/small", target_file_bytes=20_000)
    assert len([f for f in _files(f"{scratch}/small") if "/year=" in f]) > 3
