"""Per-batch summaries of stored rows: counts, engagement, averages, maxima,
language counts and the top single tags.

Every aggregate is keyed by ``batch_id`` and combines map-side; the only
collections built per batch are the language counts (one entry per language)
and the ten top tags, both bounded independently of the batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import metrics as M
from postlake.functions import tags as TG
from postlake.schema import COUNTERS

TOP_TAGS = 10


def batch_language_distribution(posts: DataFrame) -> DataFrame:
    """Rows per (batch, language); a NULL language is reported as ``unknown``."""
    return (posts.groupBy("batch_id", F.coalesce("lang", F.lit("unknown")).alias("lang"))
            .agg(F.count("*").alias("tweet_count")))


def batch_tag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each single tag per batch (a tag repeated in a row counts twice)."""
    return (posts.select("batch_id", F.explode(TG.split_tags(F.col("hashtags"))).alias("hashtag"))
            .groupBy("batch_id", "hashtag").agg(F.count("*").alias("tag_count")))


TOP_K_SPLITS = 16


def batch_top_hashtags(posts: DataFrame, n: int = TOP_TAGS, splits: int = TOP_K_SPLITS) -> DataFrame:
    """Each batch's ``n`` most frequent single tags (ties broken by tag).

    Exact two-stage top-k: the tags of a batch are first ranked within
    ``splits`` hash groups, keeping ``n`` each, then the at most
    ``n * splits`` survivors are ranked per batch. A batch with very many
    distinct tags is therefore never ranked in a single task.
    """
    order = [F.desc("tag_count"), F.asc("hashtag")]
    counts = batch_tag_counts(posts).withColumn(
        "_split", F.pmod(F.xxhash64("hashtag"), F.lit(int(splits))))
    first = Window.partitionBy("batch_id", "_split").orderBy(*order)
    survivors = (counts.withColumn("_r", F.row_number().over(first))
                 .filter(F.col("_r") <= n).drop("_r", "_split"))
    final = Window.partitionBy("batch_id").orderBy(*order)
    return (survivors.withColumn("rank", F.row_number().over(final))
            .filter(F.col("rank") <= n))


def batch_summary(posts: DataFrame) -> DataFrame:
    """One row per batch: date, counts, engagement, two-place averages, maxima,
    language map and top ten tags as ``(tag, count)``.

    All rows are added up once, by batch, batch time and language, in a hash
    table; what is left, a few rows per batch, is then folded by language and
    by batch. The top tags are joined on.
    """
    c = {name: F.coalesce(F.col(name), F.lit(0)) for name in COUNTERS}
    rows = posts.select("batch_id", F.coalesce("lang", F.lit("unknown")).alias("lang_u"),
                        "batch_datetime", *[c[n].alias(n) for n in COUNTERS])
    sums = [f"_s_{n}" for n in COUNTERS]
    grouped = (rows.groupBy("batch_id", "batch_datetime", "lang_u")
               .agg(F.count("*").alias("n"), *[F.sum(n).alias(s) for n, s in zip(COUNTERS, sums)],
                    F.max("like_count").alias("max_likes"), F.max("retweet_count").alias("max_retweets")))

    def folded(of: DataFrame, keys: list[str], *more: F.Column) -> DataFrame:
        return of.groupBy(*keys).agg(F.min("batch_datetime").alias("batch_datetime"), F.sum("n").alias("n"),
                                     *[F.sum(s).alias(s) for s in sums],
                                     *[F.max(m).alias(m) for m in ("max_likes", "max_retweets")], *more)

    languages = F.map_from_entries(F.collect_list(F.struct("lang_u", "n"))).alias("language_distribution")
    folded = (folded(folded(grouped, ["batch_id", "lang_u"]), ["batch_id"], languages)
              .withColumnsRenamed({"n": "total_tweets", "batch_datetime": "_bdt"}))
    n = F.col("total_tweets")
    base = folded.select(
        "batch_id", F.substring("_bdt", 1, 10).alias("batch_date"), "total_tweets",
        sum((F.col(f"_s_{x}") for x in COUNTERS[1:]), F.col(f"_s_{COUNTERS[0]}"))
        .alias("total_engagement"),
        *[M.round_mean(F.col(f"_s_{name}"), n, 2).alias(alias) for name, alias in
          zip(COUNTERS, ["avg_likes", "avg_retweets", "avg_replies", "avg_quotes"])],
        "max_likes", "max_retweets", "language_distribution")
    tops = (batch_top_hashtags(posts).groupBy("batch_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "hashtag", "tag_count"))).alias("_t"))
            .select("batch_id", F.transform("_t", lambda t: F.struct(
                t["hashtag"].alias("tag"), t["tag_count"].alias("count"))).alias("top_hashtags")))
    empty_tags = F.array().cast("array<struct<tag:string,count:bigint>>")
    return (base.join(tops, "batch_id", "left")
            .select(*[col for col in base.columns],
                    F.coalesce("top_hashtags", empty_tags).alias("top_hashtags")))


# Reference SQL (DuckDB) stating what the language distribution returns.
BATCH_LANGUAGE_DISTRIBUTION_SQL = """
SELECT batch_id, coalesce(lang, 'unknown') AS lang, count(*) AS tweet_count
FROM processed_posts GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for each batch's ten most frequent single tags, ties broken by tag.
BATCH_TOP_HASHTAGS_SQL = r"""
WITH tags AS (
  SELECT batch_id, regexp_replace(t, '^\s+|\s+$', '', 'g') AS hashtag
  FROM (SELECT batch_id, unnest(string_split(hashtags, ',')) AS t
        FROM processed_posts WHERE hashtags IS NOT NULL)),
counts AS (
  SELECT batch_id, hashtag, count(*) AS tag_count FROM tags WHERE hashtag <> ''
  GROUP BY batch_id, hashtag),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY tag_count DESC, hashtag) AS rn
  FROM counts)
SELECT batch_id, hashtag, tag_count FROM ranked WHERE rn <= 10
"""
