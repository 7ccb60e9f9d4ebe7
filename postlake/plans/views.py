"""The five analytics views over the processed post table.

Each is a plain ``DataFrame -> DataFrame`` aggregate. Aggregation is hash
based with a map-side partial step, so a hot key (one author with a tenth of
all rows, one very common tag) collapses to one partial row per task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions import metrics as M
from postlake.functions import tags as TG
from postlake.plans.reference_sql import ENG as _E
from postlake.plans.reference_sql import mean_sql as _m

ENGAGEMENT_RANGES = ["No Engagement", "1-100", "101-1K", "1K-10K", "10K-100K", "100K+"]


def _numeric(col, numeric: str):
    """Averages and shares as DOUBLE, or as DECIMAL(15,2) (``numeric="decimal"``)."""
    if numeric == "decimal":
        return col.cast("decimal(15,2)")
    if numeric != "double":
        raise ValueError("numeric must be 'double' or 'decimal'")
    return col


def daily_tweet_summary(posts: DataFrame, numeric: str = "double") -> DataFrame:
    """Per post date and language: count, counter sums, engagement total,
    two-place averages and the largest likes and retweets."""
    eng = M.engagement()
    agg = (posts.groupBy(M.post_date().alias("tweet_date"), "lang")
           .agg(F.count("*").alias("total_tweets"),
                F.sum("like_count").alias("total_likes"),
                F.sum("retweet_count").alias("total_retweets"),
                F.sum("reply_count").alias("total_replies"),
                F.sum("quote_count").alias("total_quotes"),
                F.sum(eng).alias("total_engagement"),
                F.max("like_count").alias("max_likes"),
                F.max("retweet_count").alias("max_retweets")))
    n = F.col("total_tweets")
    return (agg.select(
        "tweet_date", "lang", "total_tweets", "total_likes", "total_retweets",
        "total_replies", "total_quotes", "total_engagement",
        _numeric(M.round_mean(F.col("total_likes"), n, 2), numeric).alias("avg_likes"),
        _numeric(M.round_mean(F.col("total_retweets"), n, 2), numeric).alias("avg_retweets"),
        _numeric(M.round_mean(F.col("total_replies"), n, 2), numeric).alias("avg_replies"),
        _numeric(M.round_mean(F.col("total_quotes"), n, 2), numeric).alias("avg_quotes"),
        "max_likes", "max_retweets")
        .orderBy(F.desc("tweet_date"), F.asc_nulls_last("lang")))


def hashtag_performance(posts: DataFrame, numeric: str = "double") -> DataFrame:
    """Per whole hashtag string (not split): count, like and engagement totals, average likes."""
    agg = (posts.filter(TG.nonempty_tags())
           .groupBy("hashtags")
           .agg(F.count("*").alias("tweet_count"),
                F.sum("like_count").alias("total_likes"),
                F.sum(M.engagement()).alias("total_engagement")))
    return agg.withColumn("avg_likes", _numeric(
        M.round_mean(F.col("total_likes"), F.col("tweet_count"), 2), numeric))


def user_performance(posts: DataFrame, numeric: str = "double") -> DataFrame:
    """Per (username, user_id): totals, average likes and latest post date."""
    # By date first: that step is a hash aggregate, and only its few rows are sorted for the latest date.
    daily = (posts.groupBy("username", "user_id", M.post_date().alias("date"))
             .agg(F.count("*").alias("tweet_count"),
                  F.sum("like_count").alias("total_likes"),
                  F.sum("retweet_count").alias("total_retweets"),
                  F.sum(M.engagement()).alias("total_engagement")))
    sums = ["tweet_count", "total_likes", "total_retweets", "total_engagement"]
    agg = (daily.groupBy("username", "user_id")
           .agg(*(F.sum(c).alias(c) for c in sums), F.max("date").alias("last_tweet_date")))
    return agg.select("username", "user_id", "tweet_count", "total_likes", "total_retweets",
                      "total_engagement",
                      _numeric(M.round_mean(F.col("total_likes"), F.col("tweet_count"), 2),
                               numeric).alias("avg_likes"),
                      "last_tweet_date")


def language_trends(posts: DataFrame) -> DataFrame:
    """Per post date and language: count and engagement total."""
    return (posts.groupBy(M.post_date().alias("tweet_date"), "lang")
            .agg(F.count("*").alias("tweet_count"),
                 F.sum(M.engagement()).alias("total_engagement"))
            .orderBy(F.desc("tweet_date"), F.desc("total_engagement")))


def engagement_range(eng):
    """Inclusive engagement bands; anything else (including NULL) is ``100K+``."""
    return (F.when(eng == 0, "No Engagement")
            .when(eng.between(1, 100), "1-100")
            .when(eng.between(101, 1000), "101-1K")
            .when(eng.between(1001, 10000), "1K-10K")
            .when(eng.between(10001, 100000), "10K-100K")
            .otherwise("100K+"))


def engagement_distribution(posts: DataFrame, numeric: str = "double") -> DataFrame:
    """Rows per engagement band and the band's share of all rows, in percent (2 places).

    The grand total is taken over the (at most six) aggregated bands, so the
    single-partition window touches six rows, not the table.
    """
    counts = posts.groupBy(engagement_range(M.engagement()).alias("engagement_range")) \
        .agg(F.count("*").alias("tweet_count"))
    total = F.sum("tweet_count").over(_whole())
    order = F.array_position(F.array(*[F.lit(r) for r in ENGAGEMENT_RANGES]),
                             F.col("engagement_range"))
    return (counts.select("engagement_range", "tweet_count",
                          _numeric(M.round_mean(F.col("tweet_count") * 100, total, 2), numeric)
                          .alias("percentage"),
                          order.alias("_o"))
            .orderBy("_o").drop("_o"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def ordered(view: DataFrame, order: list[str | Column] | None = None, limit: int | None = None) -> DataFrame:
    """``view`` sorted by the columns of ``order``, with at most ``limit`` rows."""
    rows = view.orderBy(*order) if order else view
    return rows if limit is None else rows.limit(limit)


VIEWS = {
    "daily_tweet_summary": daily_tweet_summary,
    "hashtag_performance": hashtag_performance,
    "user_performance": user_performance,
    "language_trends": language_trends,
    "engagement_distribution": engagement_distribution,
}


def register_views(spark: SparkSession, posts: DataFrame, table: str = "processed") -> DataFrame:
    """Register the processed table and the five views by name for SQL users.

    Views are temporary and not materialised: each SQL query over a view is
    planned against the underlying table. Returns one row per view with the
    number of rows it currently returns.
    """
    posts.createOrReplaceTempView(table)
    counts = []
    for name, build in VIEWS.items():
        build(spark.table(table)).createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("view_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB) stating what each view returns.

DAILY_TWEET_SUMMARY_SQL = f"""
SELECT substr(created_at, 1, 10) AS tweet_date, lang, count(*) AS total_tweets,
       CAST(sum(like_count) AS BIGINT) AS total_likes, CAST(sum(retweet_count) AS BIGINT) AS total_retweets,
       CAST(sum(reply_count) AS BIGINT) AS total_replies, CAST(sum(quote_count) AS BIGINT) AS total_quotes,
       CAST(sum({_E}) AS BIGINT) AS total_engagement,
       {_m('sum(like_count)', 'count(*)', 2)} AS avg_likes, {_m('sum(retweet_count)', 'count(*)', 2)} AS avg_retweets,
       {_m('sum(reply_count)', 'count(*)', 2)} AS avg_replies, {_m('sum(quote_count)', 'count(*)', 2)} AS avg_quotes,
       max(like_count) AS max_likes, max(retweet_count) AS max_retweets
FROM processed_posts GROUP BY 1, 2 ORDER BY tweet_date DESC
"""

HASHTAG_PERFORMANCE_SQL = f"""
SELECT hashtags, count(*) AS tweet_count, CAST(sum(like_count) AS BIGINT) AS total_likes,
       CAST(sum({_E}) AS BIGINT) AS total_engagement, {_m('sum(like_count)', 'count(*)', 2)} AS avg_likes
FROM processed_posts WHERE hashtags IS NOT NULL AND hashtags <> '' GROUP BY hashtags
"""

USER_PERFORMANCE_SQL = f"""
SELECT username, user_id, count(*) AS tweet_count, CAST(sum(like_count) AS BIGINT) AS total_likes,
       CAST(sum(retweet_count) AS BIGINT) AS total_retweets, CAST(sum({_E}) AS BIGINT) AS total_engagement,
       {_m('sum(like_count)', 'count(*)', 2)} AS avg_likes, max(substr(created_at, 1, 10)) AS last_tweet_date
FROM processed_posts GROUP BY username, user_id
"""

LANGUAGE_TRENDS_SQL = f"""
SELECT substr(created_at, 1, 10) AS tweet_date, lang, count(*) AS tweet_count,
       CAST(sum({_E}) AS BIGINT) AS total_engagement
FROM processed_posts GROUP BY 1, 2 ORDER BY tweet_date DESC, total_engagement DESC
"""

ENGAGEMENT_DISTRIBUTION_SQL = f"""
WITH r AS (
  SELECT CASE WHEN {_E} = 0 THEN 'No Engagement' WHEN {_E} BETWEEN 1 AND 100 THEN '1-100'
              WHEN {_E} BETWEEN 101 AND 1000 THEN '101-1K' WHEN {_E} BETWEEN 1001 AND 10000 THEN '1K-10K'
              WHEN {_E} BETWEEN 10001 AND 100000 THEN '10K-100K' ELSE '100K+' END AS engagement_range
  FROM processed_posts)
SELECT engagement_range, count(*) AS tweet_count,
       {_m('100 * count(*)', '(SELECT count(*) FROM processed_posts)', 2)} AS percentage
FROM r GROUP BY engagement_range
"""
