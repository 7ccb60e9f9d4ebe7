"""How tags and posts develop: tags used together, rising tags, growth between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.metrics import engagement, post_date, round_mean
from postlake.functions.tags import split_tags
from postlake.plans.reference_sql import ENG as _E
from postlake.plans.reference_sql import mean_sql as _m


def hashtag_pairs(posts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` pairs of single tags that most rows hold together, with their mean likes.

    Rows with the same tag string are added up first, so a common set of tags
    is paired once, not once per post. Pairs then add up in each task before
    they are sent. ``tag_a`` is the smaller tag by code points.
    """
    sets = posts.where("hashtags IS NOT NULL").groupBy("hashtags").agg(F.count("*").alias("rows"), F.sum("like_count").alias("likes"))
    tags = sets.select(F.array_sort(F.array_distinct(split_tags(F.col("hashtags")))).alias("tags"), "rows", "likes")
    first = tags.select("rows", "likes", "tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = first.select("rows", "likes", "tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    found = pairs.groupBy("tag_a", "tag_b").agg(F.sum("rows").alias("occurrences"), F.sum("likes").alias("likes"))
    return (found.orderBy(F.desc("occurrences"), "tag_a", "tag_b").limit(n)
            .select("tag_a", "tag_b", "occurrences", round_mean(F.col("likes"), F.col("occurrences"), 0).alias("avg_likes")))


def trending_hashtags(posts: DataFrame, n: int = 10) -> DataFrame:
    """Per week (Monday to Sunday), the ``n`` single tags whose number of posts rose most over the week before.

    A post counts once per tag and week, however many batches stored it. Each
    week's count also serves as the next week's earlier count, so no week is
    joined with another. Rows without a real post date are left out.
    """
    date = F.when(post_date().rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), post_date().try_cast("date"))
    tagged = (posts.select(date.alias("date"), "tweet_id", F.explode(split_tags(F.col("hashtags"))).alias("hashtag"))
              .where(F.year("date") >= 1))
    counts = (tagged.select(F.trunc("date", "week").alias("week_start"), "hashtag", "tweet_id").distinct()
              .groupBy("week_start", "hashtag").agg(F.count("*").alias("posts")))
    none = F.lit(0).cast("long")
    ahead = F.array(F.struct("week_start", F.col("posts").alias("now"), none.alias("before")),
                    F.struct(F.date_add("week_start", 7).alias("week_start"), none.alias("now"), F.col("posts").alias("before")))
    weeks = (counts.select("hashtag", F.inline(ahead)).groupBy("week_start", "hashtag")
             .agg(F.sum("now").alias("tweet_count"), F.sum("before").alias("previous_count"))
             .withColumn("rise", F.col("tweet_count") - F.col("previous_count")).where("rise > 0"))
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("rise"), "hashtag"))
    return weeks.withColumn("rank", rank).where(F.col("rank") <= n).drop("rank")


def engagement_growth(posts: DataFrame) -> DataFrame:
    """How the engagement of each post stored by several batches changed from snapshot to snapshot.

    A snapshot is what one batch stored of a post, at its greatest engagement
    if stored twice. Snapshots follow each other by batch time, then batch ID.
    ``largest_step`` is the greatest change between neighbours, the earliest
    one if tied. All steps after the first grouping share one exchange.
    """
    snapshots = posts.groupBy("tweet_id", "batch_datetime", "batch_id").agg(F.max(engagement()).alias("eng"))
    ordered = Window.partitionBy("tweet_id").orderBy("batch_datetime", "batch_id")
    steps = snapshots.select("tweet_id", "batch_datetime", "eng", (F.col("eng") - F.lag("eng").over(ordered)).alias("step"),
                             F.row_number().over(ordered).alias("at"))
    best = F.max(F.when(F.col("step").isNotNull(), F.struct("step", (-F.col("at")).alias("before"), "batch_datetime")))
    found = steps.groupBy("tweet_id").agg(
        F.count("*").alias("snapshots"), F.min_by(F.struct("batch_datetime", "eng"), "at").alias("first"),
        F.max_by(F.struct("batch_datetime", "eng"), "at").alias("last"), best.alias("best")).where("snapshots > 1")
    return found.select(
        "tweet_id", "snapshots", F.col("first.batch_datetime").alias("first_batch_datetime"), F.col("last.batch_datetime").alias("last_batch_datetime"),
        F.col("first.eng").alias("first_engagement"), F.col("last.eng").alias("last_engagement"),
        (F.col("last.eng") - F.col("first.eng")).alias("growth"), F.col("best.step").alias("largest_step"),
        F.col("best.batch_datetime").alias("largest_step_datetime"))


# Reference SQL (DuckDB). Single tags of a row, once each:
_TAGS = r"""
  SELECT *, list_distinct(list_filter(list_transform(string_split(hashtags, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: t <> '')) AS tags
  FROM processed_posts WHERE hashtags IS NOT NULL"""

HASHTAG_PAIRS_SQL = f"""
WITH tagged AS ({_TAGS}),
numbered AS (SELECT row_number() OVER () AS rn, tags, like_count FROM tagged),
singles AS (SELECT rn, like_count, unnest(tags) AS tag FROM numbered)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS occurrences, {_m('sum(a.like_count)', 'count(*)', 0)} AS avg_likes
FROM singles a JOIN singles b ON a.rn = b.rn AND a.tag < b.tag
GROUP BY 1, 2 ORDER BY occurrences DESC, tag_a, tag_b LIMIT 50
"""

TRENDING_HASHTAGS_SQL = f"""
WITH tagged AS ({_TAGS}),
singles AS (
  SELECT CAST(date_trunc('week', try_cast(substr(created_at, 1, 10) AS DATE)) AS DATE) AS week_start, tweet_id, unnest(tags) AS hashtag
  FROM tagged WHERE regexp_full_match(substr(created_at, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr(created_at, 1, 4) <> '0000'),
counts AS (
  SELECT week_start, hashtag, count(DISTINCT tweet_id) AS tweet_count FROM singles WHERE week_start IS NOT NULL GROUP BY 1, 2),
rises AS (
  SELECT c.*, coalesce(p.tweet_count, 0) AS previous_count, c.tweet_count - coalesce(p.tweet_count, 0) AS rise
  FROM counts c LEFT JOIN counts p ON p.hashtag = c.hashtag AND p.week_start = c.week_start - 7)
SELECT * FROM rises WHERE rise > 0
QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, hashtag) <= 10
"""

ENGAGEMENT_GROWTH_SQL = f"""
WITH snapshots AS (
  SELECT tweet_id, batch_datetime, batch_id, max({_E}) AS eng FROM processed_posts GROUP BY ALL),
steps AS (
  SELECT *, eng - lag(eng) OVER w AS step, row_number() OVER w AS place FROM snapshots
  WINDOW w AS (PARTITION BY tweet_id ORDER BY batch_datetime, batch_id)),
ends AS (
  SELECT tweet_id, count(*) AS snapshots, min(batch_datetime) AS first_batch_datetime, max(batch_datetime) AS last_batch_datetime,
         arg_min(eng, place) AS first_engagement, arg_max(eng, place) AS last_engagement, max(step) AS largest_step
  FROM steps GROUP BY tweet_id HAVING count(*) > 1)
SELECT tweet_id, snapshots, first_batch_datetime, last_batch_datetime, first_engagement, last_engagement,
       last_engagement - first_engagement AS growth, largest_step,
       (SELECT arg_min(batch_datetime, place) FROM steps s WHERE s.tweet_id = ends.tweet_id AND s.step = ends.largest_step) AS largest_step_datetime
FROM ends
"""
