"""Bodies that are easily lost: large ones, repeated keys, text after the first value. All made up for the tests."""

import json

from pyspark.sql import functions as F
from postlake.operators import validate as V
from postlake.plans import dashboard as D
from postlake.sources import landed as L
from tests.builders import landed, posts, record


def counts(spark, bodies):
    rows = L.parse_bodies(landed(spark, bodies)).select("raw_key", "readable", "n_records").collect()
    return {r.raw_key: (r.readable, r.n_records) for r in rows}


def test_bodies(spark):
    one = json.dumps(record())
    assert counts(spark, {
        "repeated key": '[{"id": "1", "id": "2"}, {"id": "3"}]', "repeated key, lines": '{"id": "1", "id": "2"}\n{"id": "3"}',
        "truncated": f"[{one}, {one[:40]}", "words after": f"[{one}] xyz", "two values in a line": f"{one}, {one}",
        "empty": "[]", "lines": f"{one}\n\n{one}\n",
    }) == {"repeated key": (True, 2), "repeated key, lines": (True, 2), "truncated": (False, 0), "words after": (False, 0),
           "two values in a line": (False, 0), "empty": (True, 0), "lines": (True, 2)}


def test_a_body_above_the_limit_of_one_variant(spark):
    text = "x" * 1_000_000
    body = "concat('[', array_join(array_repeat(to_json(named_struct('id', '1', 'text', t)), 140), ','), ']')"
    big = spark.createDataFrame([(text,)], "t string").selectExpr(
        "'big' AS raw_key", "'b' AS bucket", "timestamp'2026-01-01' AS landed_at", f"{body} AS body")
    assert L.parse_bodies(big).select("n_records").first()[0] == 140


def test_large_counters_do_not_overflow(spark):
    rows = spark.createDataFrame([("b", "k", 0, "1", 2**63 - 1, 1, 1, 1), ("b", "k", 1, "2", 0, 0, 0, 0)],
                                 "batch_id string, raw_key string, pos int, tweet_id string, like_count long, retweet_count long, reply_count long, quote_count long")
    assert [r.tweet_id for r in V.zero_engagement_warnings(rows).collect()] == ["2"]


def test_year_zero_is_no_hour(spark):
    rows = posts(spark, [{"created_at": "0000-01-01T00:00:00.000Z"}, {"created_at": "2026-06-01T00:10:00.000Z"}])
    assert D.low_volume_hours(rows).count() == 1


def test_files_of_one_row_group_are_dealt_out(spark, tmp_path):
    landed(spark, {f"file {i}": [record()] for i in range(64)}).coalesce(1).write.parquet(f"{tmp_path}/files")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        files = spark.read.parquet(f"{tmp_path}/files")
        assert files.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert files.select(F.spark_partition_id()).distinct().count() == 1
        parts = L.spread(files).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(parts) >= spark.sparkContext.defaultParallelism and sum(r["count"] for r in parts) == 64
