"""The query catalogue: volume, language, top-post, trailing-day and tag queries,
and the three sample queries on author activity and tag frequency.

Top-k queries end in ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition. Ties at the
cut are broken by the group key so the output is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions import metrics as M
from postlake.functions import tags as TG
from postlake.plans.reference_sql import ENG as _E
from postlake.plans.reference_sql import mean_sql as _m

# An instant with an explicit zone; the fraction is optional and of any length.
ZONED_INSTANT = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                 r"(Z|[+-][0-9]{2}:[0-9]{2})\z")


def tweet_volume(posts: DataFrame) -> DataFrame:
    """Rows per post date, newest first."""
    return (posts.groupBy(M.post_date().alias("tweet_date"))
            .agg(F.count("*").alias("tweet_count"))
            .orderBy(F.desc("tweet_date")))


def engagement_by_language(posts: DataFrame) -> DataFrame:
    """Per language: count and whole-number average of each counter, busiest first."""
    agg = posts.groupBy("lang").agg(F.count("*").alias("tweet_count"),
                                    *[F.sum(c).alias(f"_s{i}") for i, c in enumerate(
                                        ["like_count", "retweet_count", "reply_count", "quote_count"])])
    n = F.col("tweet_count")
    return (agg.select("lang", "tweet_count",
                       M.round_mean(F.col("_s0"), n, 0).alias("avg_likes"),
                       M.round_mean(F.col("_s1"), n, 0).alias("avg_retweets"),
                       M.round_mean(F.col("_s2"), n, 0).alias("avg_replies"),
                       M.round_mean(F.col("_s3"), n, 0).alias("avg_quotes"))
            .orderBy(F.desc("tweet_count"), F.asc_nulls_last("lang")))


def top_tweets(posts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` stored rows with the highest engagement; rows are not de-duplicated."""
    return (posts.select("tweet_id", "username", "text", "created_at", "like_count",
                         "retweet_count", "reply_count", "quote_count",
                         M.engagement().alias("total_engagement"))
            .orderBy(F.desc("total_engagement"), "tweet_id", "created_at")
            .limit(n))


def instant(col: str = "created_at"):
    """The instant of an ISO 8601 text with a zone, NULL for any other shape."""
    c = F.col(col)
    return F.when(c.rlike(ZONED_INSTANT), c.try_cast("timestamp"))


def last_24_hours(posts: DataFrame, hours: int = 24) -> DataFrame:
    """Per date, ``HH:MM`` minute and language, over the ``hours`` up to the newest post.

    The newest instant is an uncorrelated scalar subquery, so the whole query
    stays one lazy plan; the row exactly ``hours`` before the newest is kept.
    """
    timed = posts.select("created_at", "lang", "like_count", "retweet_count",
                         instant().alias("instant"))
    newest = timed.agg(F.max("instant")).scalar()
    cutoff = newest - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (timed.filter(F.col("instant") >= cutoff)
            .groupBy(F.substring("created_at", 1, 10).alias("tweet_date"),
                     F.substring("created_at", 12, 5).alias("time_hour"), "lang")
            .agg(F.count("*").alias("tweet_count"),
                 F.sum("like_count").alias("total_likes"),
                 F.sum("retweet_count").alias("total_retweets"))
            .orderBy(F.desc("tweet_date"), F.desc("time_hour"), F.asc_nulls_last("lang")))


def hashtag_combinations(posts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent whole hashtag strings with whole-number average likes."""
    return (posts.filter(TG.nonempty_tags())
            .groupBy("hashtags")
            .agg(F.count("*").alias("occurrences"), F.sum("like_count").alias("_likes"))
            .select("hashtags", "occurrences",
                    M.round_mean(F.col("_likes"), F.col("occurrences"), 0).alias("avg_likes"))
            .orderBy(F.desc("occurrences"), "hashtags")
            .limit(n))


def user_stats(posts: DataFrame) -> DataFrame:
    """Per username: rows, whole-number average likes and the most retweets, most active first."""
    return (posts.groupBy("username")
            .agg(F.count("*").alias("total_tweets"), F.sum("like_count").alias("_likes"),
                 F.max("retweet_count").alias("max_retweets"))
            .select("username", "total_tweets",
                    M.round_mean(F.col("_likes"), F.col("total_tweets"), 0).alias("avg_likes"),
                    "max_retweets")
            .orderBy(F.desc("total_tweets"), "username"))


def hashtag_frequency(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-empty whole hashtag strings."""
    return (posts.filter(TG.nonempty_tags())
            .groupBy("hashtags").agg(F.count("*").alias("frequency"))
            .orderBy(F.desc("frequency"), "hashtags")
            .limit(n))


def user_like_retweet_total(posts: DataFrame) -> DataFrame:
    """Per username: likes plus retweets (replies and quotes not counted), highest first."""
    return (posts.groupBy("username")
            .agg(F.sum(F.col("like_count") + F.col("retweet_count")).alias("total_engagement"))
            .orderBy(F.desc("total_engagement"), "username"))


# Reference SQL (DuckDB) stating what each query returns. Top-k queries break
# ties at the cut the same way as the Spark plans, so both sides agree exactly.

TWEET_VOLUME_SQL = """
SELECT substr(created_at, 1, 10) AS tweet_date, count(*) AS tweet_count
FROM processed_posts GROUP BY 1 ORDER BY tweet_date DESC
"""

ENGAGEMENT_BY_LANGUAGE_SQL = f"""
SELECT lang, count(*) AS tweet_count, {_m('sum(like_count)', 'count(*)', 0)} AS avg_likes,
       {_m('sum(retweet_count)', 'count(*)', 0)} AS avg_retweets,
       {_m('sum(reply_count)', 'count(*)', 0)} AS avg_replies,
       {_m('sum(quote_count)', 'count(*)', 0)} AS avg_quotes
FROM processed_posts GROUP BY lang ORDER BY tweet_count DESC
"""

TOP_TWEETS_SQL = f"""
SELECT tweet_id, username, text, created_at, like_count, retweet_count, reply_count, quote_count,
       {_E} AS total_engagement
FROM processed_posts ORDER BY total_engagement DESC, tweet_id, created_at LIMIT 100
"""

LAST_24_HOURS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(created_at,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS instant
  FROM processed_posts)
SELECT substr(created_at, 1, 10) AS tweet_date, substr(created_at, 12, 5) AS time_hour, lang,
       count(*) AS tweet_count, CAST(sum(like_count) AS BIGINT) AS total_likes,
       CAST(sum(retweet_count) AS BIGINT) AS total_retweets
FROM t WHERE instant >= (SELECT max(instant) FROM t) - INTERVAL 24 HOUR
GROUP BY 1, 2, 3 ORDER BY tweet_date DESC, time_hour DESC
"""

HASHTAG_COMBINATIONS_SQL = f"""
SELECT hashtags, count(*) AS occurrences, {_m('sum(like_count)', 'count(*)', 0)} AS avg_likes
FROM processed_posts WHERE hashtags IS NOT NULL AND hashtags <> ''
GROUP BY hashtags ORDER BY occurrences DESC, hashtags LIMIT 50
"""

USER_STATS_SQL = f"""
SELECT username, count(*) AS total_tweets, {_m('sum(like_count)', 'count(*)', 0)} AS avg_likes,
       max(retweet_count) AS max_retweets
FROM processed_posts GROUP BY username ORDER BY total_tweets DESC
"""

HASHTAG_FREQUENCY_SQL = """
SELECT hashtags, count(*) AS frequency FROM processed_posts
WHERE hashtags IS NOT NULL AND hashtags <> '' GROUP BY hashtags ORDER BY frequency DESC, hashtags LIMIT 10
"""

USER_LIKE_RETWEET_TOTAL_SQL = """
SELECT username, CAST(sum(like_count + retweet_count) AS BIGINT) AS total_engagement
FROM processed_posts GROUP BY username ORDER BY total_engagement DESC
"""
