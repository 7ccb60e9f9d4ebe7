"""The five analytics views kept as stored tables, brought up to date by each refresh.

::

    <root>/shares/<view>/   what each refresh's posts add to every group of the view
    <root>/tables/<view>/   the view over all posts so far

A refresh aggregates only its own posts, stores that share and adds up the
shares. Earlier posts are not read again. A refresh that is repeated replaces
its share, so it never counts twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.functions import metrics as M
from postlake.loads import LOAD_ID, add_load, current_rows
from postlake.plans.views import VIEWS, ordered
from postlake.schema import STORED

GROUPS = {
    "daily_tweet_summary": ["tweet_date", "lang"],
    "hashtag_performance": ["hashtags"],
    "user_performance": ["username", "user_id"],
    "language_trends": ["tweet_date", "lang"],
    "engagement_distribution": ["engagement_range"],
}
STORED_PREFIX = "stored_"
REPORT = "year int, month int, view_name string, row_count long, tweet_count long, updated_rows long"


def _with_text(shape: T.StructType, *names: str) -> T.StructType:
    return T.StructType([*shape.fields, *(T.StructField(name, T.StringType()) for name in names)])


def _post_count(view: DataFrame) -> str:
    return "total_tweets" if "total_tweets" in view.columns else "tweet_count"


def _is_ratio(column: str) -> bool:
    return column.startswith("avg_") or column == "percentage"


def _ratio(column: str, posts: str) -> Column:
    if column == "percentage":  # over the few engagement bands
        return M.round_mean(F.col(posts) * 100, F.sum(posts).over(Window.partitionBy()), 2)
    return M.round_mean(F.col(column.replace("avg_", "total_")), F.col(posts), 2)


def _refresh_view(posts: DataFrame, root: str, name: str, refresh: str) -> tuple[int, int, int]:
    spark = posts.sparkSession
    view, groups = VIEWS[name](posts), GROUPS[name]
    share = view.drop(*filter(_is_ratio, view.columns)).withColumn("refresh", F.lit(refresh))
    path = f"{root}/shares/{name}"
    add_load(share, path, "refresh", noted=spark.range(1).select(F.lit(refresh).alias("refresh")))
    shares = current_rows(spark.read.schema(_with_text(share.schema, LOAD_ID)).parquet(path), path, "refresh")

    measures = [c for c in share.columns if c not in [*groups, "refresh"]]
    added = [(F.max if c.startswith(("max_", "last_")) else F.sum)(c).alias(c) for c in measures]
    updated = F.max(F.col("refresh") == refresh).alias("updated")
    count = _post_count(view)
    columns = [_ratio(c, count).alias(c) if _is_ratio(c) else F.col(c) for c in view.columns]
    table = shares.groupBy(*groups).agg(*added, updated).select(*columns, "updated", F.lit(name).alias("view"))
    add_load(table, f"{root}/tables/{name}", "view", [LOAD_ID], noted=spark.range(1).select(F.lit(name).alias("view")))
    read_view_table(spark, root, name).createOrReplaceTempView(STORED_PREFIX + name)
    return tuple(_stored(spark, root, name).agg(F.count("*"), F.coalesce(F.sum(count), F.lit(0)), F.count_if("updated")).first())


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = f"{root}/tables/{name}"
    shape = T.StructType([*VIEWS[name](spark.createDataFrame([], STORED)).schema.fields, T.StructField("updated", T.BooleanType())])
    return current_rows(spark.read.schema(_with_text(shape, "view", LOAD_ID)).parquet(path), path, "view")


def read_view_table(spark: SparkSession, root: str, name: str, order: list[str | Column] | None = None, limit: int | None = None) -> DataFrame:
    """The stored table of view ``name``, in a chosen order and with at most ``limit`` rows."""
    return ordered(_stored(spark, root, name).drop("updated", "view"), order, limit)


def refresh_views(posts: DataFrame, root: str, year: int, month: int) -> list[tuple]:
    """Add the posts of one month to the five stored tables, which SQL finds as ``stored_<view>``.

    Returns a row for each view: ``year, month, view_name``, the table's rows, the
    posts that they count, and the rows whose group holds one of these posts.
    """
    refresh = f"{year:04d}-{month:02d}"
    one = inheritable_thread_target(posts.sparkSession)(lambda name: _refresh_view(posts, root, name, refresh))
    with ThreadPoolExecutor(len(VIEWS)) as pool:
        return [(year, month, name, *counts) for name, counts in zip(VIEWS, pool.map(one, VIEWS), strict=True)]


def refresh_by_month(posts: DataFrame, root: str) -> DataFrame:
    """Refresh the stored tables with each month of ``posts`` in order; the rows of all refreshes."""
    months = posts.select("year", "month").where("year IS NOT NULL AND month IS NOT NULL").distinct().orderBy("year", "month")
    report = []
    for year, month in months.collect():
        report += refresh_views(posts.where((F.col("year") == year) & (F.col("month") == month)), root, year, month)
    return posts.sparkSession.createDataFrame(report, REPORT)
