"""Table shapes used across the library."""

from __future__ import annotations

from pyspark.sql import types as T

COUNTERS = ["like_count", "retweet_count", "reply_count", "quote_count"]

METRICS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTERS])

# A landed raw post record, typed, in its nested shape.
RAW_FIELDS = ["id", "text", "created_at", "author_id", "username", "lang",
              "public_metrics", "hashtags"]
RAW_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("public_metrics", METRICS),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

# A valid record with its file and position, as validation returns it.
VALID_RECORD = T.StructType([T.StructField("raw_key", T.StringType()),
                             T.StructField("pos", T.IntegerType()), *RAW_RECORD.fields])

# The flat post row as stored in the lake, in stored column order.
FLAT_COLUMNS = ["tweet_id", "username", "user_id", "text", *COUNTERS, "hashtags",
                "lang", "created_at", "batch_id", "batch_datetime"]
FLAT = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["tweet_id", "username", "user_id", "text"]]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
    + [T.StructField(c, T.StringType())
       for c in ["hashtags", "lang", "created_at", "batch_id", "batch_datetime"]])

PARTITION_COLUMNS = ["year", "month", "day"]
STORED_COLUMNS = FLAT_COLUMNS + PARTITION_COLUMNS
STORED = T.StructType(list(FLAT.fields)
                      + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS])

# The export shape keeps the source field names and has no batch columns.
EXPORT_COLUMNS = ["id", "text", "created_at", "author_id", "username", "lang",
                  *COUNTERS, "hashtags"]
EXPORT = T.StructType(
    [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS[:6]]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
    + [T.StructField("hashtags", T.StringType())])

LANDED_FILES = T.StructType([
    T.StructField("raw_key", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

HANDOFFS = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("raw_key", T.StringType()),
    T.StructField("batch_datetime", T.StringType()),
    T.StructField("tweets_count", T.LongType()),
    T.StructField("emitted_at", T.TimestampType()),
])

LAKE_OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("storage_class", T.StringType()),
])

PROCESS_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "processed_posts": STORED,
    "landed_files": LANDED_FILES,
    "handoffs": HANDOFFS,
    "lake_objects": LAKE_OBJECTS,
    "process_runs": PROCESS_RUNS,
}
