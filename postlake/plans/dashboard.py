"""Dashboard datasets, stat cards and the dashboard filters.

The ten dashboard datasets are small aggregates of the processed table.
:func:`dashboard_refresh` computes all of them over one filtered slice from a
single scan: the aggregate datasets share one ``GROUPING SETS`` aggregation
(one Expand, one map-side partial aggregate, one shuffle) instead of ten scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import metrics as M
from postlake.functions import tags as TG
from postlake.plans import catalog as Q
from postlake.plans.reference_sql import ENG as _E
from postlake.plans.reference_sql import mean_sql as _m
from postlake.session import materialize

HOUR_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}\z"


def chart_daily_count(posts: DataFrame) -> DataFrame:
    return Q.tweet_volume(posts)


def chart_hourly_count(posts: DataFrame) -> DataFrame:
    """Rows per ``YYYY-MM-DDTHH`` prefix (a calendar hour), newest first."""
    return (posts.groupBy(M.post_hour().alias("hour"))
            .agg(F.count("*").alias("tweet_count"))
            .orderBy(F.desc("hour")))


def chart_language_engagement(posts: DataFrame) -> DataFrame:
    return Q.engagement_by_language(posts).select(
        "lang", "avg_likes", "avg_retweets", "avg_replies", "tweet_count")


def chart_top_tweets(posts: DataFrame, n: int = 20) -> DataFrame:
    return Q.top_tweets(posts, n).select(
        "username", "text", "like_count", "retweet_count", "reply_count", "quote_count",
        "total_engagement")


def chart_language_count(posts: DataFrame) -> DataFrame:
    return (posts.groupBy("lang").agg(F.count("*").alias("tweet_count"))
            .orderBy(F.desc("tweet_count"), F.asc_nulls_last("lang")))


def chart_language_trend(posts: DataFrame) -> DataFrame:
    return (posts.groupBy(M.post_date().alias("tweet_date"), "lang")
            .agg(F.count("*").alias("tweet_count"))
            .orderBy(F.desc("tweet_date"), F.desc("tweet_count"), F.asc_nulls_last("lang")))


def chart_top_hashtags(posts: DataFrame) -> DataFrame:
    return Q.hashtag_combinations(posts, 50)


def chart_hashtag_engagement(posts: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` whole hashtag strings with the most engagement."""
    return (posts.filter(TG.nonempty_tags())
            .groupBy("hashtags")
            .agg(F.count("*").alias("tweet_count"), F.sum(M.engagement()).alias("total_engagement"))
            .select("hashtags", "tweet_count", "total_engagement",
                    M.round_mean(F.col("total_engagement"), F.col("tweet_count"), 0)
                    .alias("avg_engagement"))
            .orderBy(F.desc("total_engagement"), "hashtags")
            .limit(n))


def chart_top_users(posts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` usernames with the most engagement."""
    return (posts.groupBy("username")
            .agg(F.count("*").alias("tweet_count"), F.sum(M.engagement()).alias("total_engagement"))
            .select("username", "tweet_count", "total_engagement",
                    M.round_mean(F.col("total_engagement"), F.col("tweet_count"), 0)
                    .alias("avg_engagement"))
            .orderBy(F.desc("total_engagement"), "username")
            .limit(n))


def chart_user_totals(posts: DataFrame) -> DataFrame:
    """Exact distinct usernames and total rows, in one row."""
    return posts.agg(F.count_distinct("username").cast("long").alias("unique_users"),
                     F.count("*").alias("total_tweets"))


def approx_unique_users(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct usernames estimated with HyperLogLog++ (relative standard
    deviation ``rsd``) and the exact row count. The sketch is a fixed-size
    aggregation buffer, so no task holds the set of names."""
    return posts.agg(F.approx_count_distinct("username", rsd).cast("long").alias("unique_users"),
                     F.count("*").alias("total_tweets"))


def engagement_percentiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per language: rows and approximate 50th, 90th and 99th percentiles of engagement.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error at most ``1 / accuracy`` of the group), merged map-side, and returns
    values that occur in the group.
    """
    q = F.percentile_approx(M.engagement(), [0.5, 0.9, 0.99], accuracy)
    agg = posts.groupBy("lang").agg(F.count("*").alias("tweet_count"), q.alias("_q"))
    return agg.select("lang", "tweet_count", *[F.col("_q")[i].cast("long").alias(name)
                                               for i, name in enumerate(["p50", "p90", "p99"])])


def language_share(posts: DataFrame) -> DataFrame:
    """Per language: rows and their percentage of all rows (unrounded)."""
    counts = posts.groupBy("lang").agg(F.count("*").alias("tweet_count"))
    total = F.sum("tweet_count").over(Window.partitionBy())
    return counts.select("lang", "tweet_count",
                         (F.col("tweet_count") * F.lit(100.0) / total).alias("percentage"))


def tweets_per_user(posts: DataFrame) -> DataFrame:
    """Distinct usernames, total rows and the average number of rows per username."""
    t = chart_user_totals(posts)
    return t.withColumn("avg_tweets_per_user",
                        F.when(F.col("unique_users") > 0,
                               F.col("total_tweets") / F.col("unique_users")))


def daily_likes(posts: DataFrame) -> DataFrame:
    return posts.groupBy(M.post_date().alias("date")).agg(F.sum("like_count").alias("daily_likes"))


def single_hashtag_engagement(posts: DataFrame, n: int = 50) -> DataFrame:
    """Single tags (split, stripped, counted once per row): rows and mean engagement, top ``n``."""
    tagged = posts.select(F.explode(F.array_distinct(TG.split_tags(F.col("hashtags")))).alias("hashtag"),
                          M.engagement().alias("eng"))
    return (tagged.groupBy("hashtag")
            .agg(F.count("*").alias("tweet_count"), F.avg("eng").alias("avg_engagement"))
            .orderBy(F.desc("tweet_count"), "hashtag")
            .limit(n))


def low_volume_hours(posts: DataFrame, threshold: int = 10) -> DataFrame:
    """Calendar hours between the first and last post hour with fewer than
    ``threshold`` rows, empty hours included.

    The span runs from the first to the last post hour; it is generated as a
    distributed range from the two bounds and left-joined to the per-hour counts.
    """
    hour_text = M.post_hour()
    parts = [F.substring(hour_text, a, n).cast("int") for a, n in [(1, 4), (6, 2), (9, 2), (12, 2)]]
    # wall-clock hours without a zone, so every calendar hour exists exactly once
    hour_ts = F.when(hour_text.rlike(HOUR_SHAPE) & (parts[0] >= 1),
                     F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0)))
    counts = (posts.select(hour_ts.alias("ts")).filter(F.col("ts").isNotNull())
              .groupBy("ts").agg(F.count("*").alias("tweet_count")))
    lo, hi = counts.agg(F.min("ts"), F.max("ts")).first()
    spark = posts.sparkSession
    if lo is None:
        return spark.createDataFrame([], "hour string, tweet_count bigint")
    n_hours = int((hi - lo).total_seconds() // 3600) + 1
    # the span is generated in parallel, so a long span is no single task's work
    span = spark.range(n_hours).select(
        (F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
         + F.make_dt_interval(F.lit(0), F.col("id").cast("int")))
        .alias("ts"))
    return (span.join(counts, "ts", "left")
            .select(F.concat(F.substring(F.col("ts").cast("string"), 1, 10), F.lit("T"),
                             F.substring(F.col("ts").cast("string"), 12, 2)).alias("hour"),
                    F.coalesce("tweet_count", F.lit(0)).cast("long").alias("tweet_count"))
            .filter(F.col("tweet_count") < threshold)
            .orderBy("hour"))


def filtered_slice(posts: DataFrame, date_from: str | None = None, date_to: str | None = None,
                   last_days: int | None = None, today: str | dt.date | None = None,
                   lang: str | None = None, min_likes: int | None = None,
                   hashtag: str | None = None,
                   batch_lag_days: int | None = None) -> DataFrame:
    """Rows passing the dashboard filters; every filter is optional.

    ``date_from``/``date_to`` compare with ``created_at`` as text, inclusive;
    ``last_days`` keeps post dates on or after ``today - last_days``;
    ``min_likes`` is strict; ``hashtag`` matches one single tag exactly.

    The partition is the batch date, not the post date, so a post-date filter
    prunes nothing by itself. When the caller states that posts never postdate
    their batch and arrive at most ``batch_lag_days`` late, the same bounds are
    also applied to the (year, month, day) partition columns so the scan skips
    other partitions.
    """
    conds: list[Column] = []
    created = F.col("created_at")
    lower = upper = None
    if date_from is not None:
        conds.append(created >= F.lit(date_from))
        lower = date_from[:10]
    if date_to is not None:
        conds.append(created <= F.lit(date_to))
        upper = date_to[:10]
    if last_days is not None or today is not None:
        days = 30 if last_days is None else int(last_days)
        base = dt.date.fromisoformat(str(today)[:10]) if today is not None else dt.date.today()
        start = (base - dt.timedelta(days=days)).isoformat()
        conds.append(M.post_date() >= F.lit(start))
        lower = max(lower or start, start)
    if lang is not None:
        conds.append(F.col("lang") == F.lit(lang))
    if min_likes is not None:
        conds.append(F.col("like_count") > F.lit(int(min_likes)))
    if hashtag is not None:
        conds.append(TG.has_tag(F.col("hashtags"), hashtag))
    if batch_lag_days is not None:
        part_date = F.make_date("year", "month", "day")
        if lower is not None:
            conds.append(part_date >= F.date_sub(F.lit(lower).cast("date"), 1))
        if upper is not None:
            conds.append(part_date <= F.date_add(F.lit(upper).cast("date"), int(batch_lag_days) + 1))
    out = posts
    for c in conds:
        out = out.filter(F.coalesce(c, F.lit(False)))
    return out


def pruned_count(posts: DataFrame, year: int = 2026, month: int = 6,
                 after: str = "2026-06-15") -> DataFrame:
    """Rows of one month's partitions created after ``after`` (text comparison).

    The year and month predicates are on partition columns, so a partitioned
    table reads only that month's folders.
    """
    return (posts.filter((F.col("year") == year) & (F.col("month") == month)
                         & (F.col("created_at") > F.lit(after)))
            .agg(F.count("*").alias("row_count")))


# ------------------------------------------------------------ one-pass refresh

_KEEP_NULLS = {"ignoreNullFields": "false"}
_LIMITS = {"chart_top_hashtags": 50, "chart_hashtag_engagement": 30, "chart_top_users": 50}


def dashboard_refresh(posts: DataFrame, **filters) -> DataFrame:
    """All ten dashboard datasets over one filtered slice.

    Output rows are ``dataset, position, row`` where ``row`` is the dataset
    row as JSON and ``position`` its rank in the dataset's display order.
    Nine datasets come from a single GROUPING SETS aggregate (one scan, one
    shuffle), written once as a small table; the top-posts dataset is a top-k
    over the same slice.
    """
    s = filtered_slice(posts, **filters).select(
        M.post_date().alias("tweet_date"), M.post_hour().alias("hour"), "lang", "hashtags",
        "username", "like_count", "retweet_count", "reply_count",
        M.engagement().alias("eng"))
    keys = ["tweet_date", "hour", "lang", "hashtags", "username"]
    grouped = (s.groupingSets([("tweet_date",), ("hour",), ("lang",), ("tweet_date", "lang"),
                               ("hashtags",), ("username",), ()], *keys)
               .agg(F.grouping_id(*keys).alias("gid"), F.count("*").alias("n"),
                    F.sum("like_count").alias("likes"), F.sum("retweet_count").alias("rts"),
                    F.sum("reply_count").alias("replies"), F.sum("eng").alias("eng")))
    # Each dataset needs different columns of the aggregate, so Catalyst would
    # prune it differently per dataset and scan the slice once per dataset.
    # The aggregate has one row per group; writing it once keeps it one scan.
    grouped = materialize(grouped, "dashboard")
    n = F.col("n")

    def avg0(total: str) -> Column:
        return M.round_mean(F.col(total), n, 0)

    gid = F.col("gid")
    # grouping_id bits, most significant first: tweet_date, hour, lang, hashtags, username
    gids = {"date": 0b01111, "hour": 0b10111, "lang": 0b11011, "date_lang": 0b01011,
            "tags": 0b11101, "user": 0b11110, "all": 0b11111}
    tags_ok = TG.nonempty_tags()
    rows = [
        ("chart_daily_count", gid == gids["date"],
         F.struct("tweet_date", n.alias("tweet_count")), [F.desc("tweet_date")]),
        ("chart_hourly_count", gid == gids["hour"],
         F.struct("hour", n.alias("tweet_count")), [F.desc("hour")]),
        ("chart_language_engagement", gid == gids["lang"],
         F.struct("lang", avg0("likes").alias("avg_likes"), avg0("rts").alias("avg_retweets"),
                  avg0("replies").alias("avg_replies"), n.alias("tweet_count")),
         [F.desc("n"), F.asc_nulls_last("lang")]),
        ("chart_language_count", gid == gids["lang"],
         F.struct("lang", n.alias("tweet_count")), [F.desc("n"), F.asc_nulls_last("lang")]),
        ("chart_language_trend", gid == gids["date_lang"],
         F.struct("tweet_date", "lang", n.alias("tweet_count")),
         [F.desc("tweet_date"), F.desc("n"), F.asc_nulls_last("lang")]),
        ("chart_top_hashtags", (gid == gids["tags"]) & tags_ok,
         F.struct("hashtags", n.alias("occurrences"), avg0("likes").alias("avg_likes")),
         [F.desc("n"), F.asc("hashtags")]),
        ("chart_hashtag_engagement", (gid == gids["tags"]) & tags_ok,
         F.struct("hashtags", n.alias("tweet_count"), F.col("eng").alias("total_engagement"),
                  avg0("eng").alias("avg_engagement")),
         [F.desc("eng"), F.asc("hashtags")]),
        ("chart_top_users", gid == gids["user"],
         F.struct("username", n.alias("tweet_count"), F.col("eng").alias("total_engagement"),
                  avg0("eng").alias("avg_engagement")),
         [F.desc("eng"), F.asc("username")]),
    ]
    parts = []
    for name, cond, payload, order in rows:
        chosen = grouped.filter(cond)
        if name in _LIMITS:
            # top-k first, so the ranking window below sees k rows, not every group
            chosen = chosen.orderBy(*order).limit(_LIMITS[name])
        ranked = chosen.select(
            F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).alias("position"),
            F.to_json(payload, _KEEP_NULLS).alias("row"))
        parts.append(ranked.select(F.lit(name).alias("dataset"), "position", "row"))
    users = (grouped.groupBy().agg(
        F.count_if(gid == gids["user"]).cast("long").alias("unique_users"),
        F.sum(F.when(gid == gids["all"], n)).alias("total_tweets"))
        .select(F.lit("chart_user_totals").alias("dataset"), F.lit(1).alias("position"),
                F.to_json(F.struct("unique_users", F.coalesce("total_tweets", F.lit(0))
                                   .alias("total_tweets")), _KEEP_NULLS).alias("row")))
    top = chart_top_tweets(filtered_slice(posts, **filters))
    top_rows = top.select(F.lit("chart_top_tweets").alias("dataset"),
                          F.row_number().over(Window.partitionBy(F.lit(1))
                                              .orderBy(F.desc("total_engagement"), "username", "text"))
                          .alias("position"),
                          F.to_json(F.struct(*top.columns), _KEEP_NULLS).alias("row"))
    out = parts[0]
    for p in parts[1:] + [users, top_rows]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) stating what each dataset returns.

CHART_HOURLY_COUNT_SQL = """
SELECT substr(created_at, 1, 13) AS hour, count(*) AS tweet_count
FROM processed_posts GROUP BY 1 ORDER BY hour DESC
"""

CHART_LANGUAGE_ENGAGEMENT_SQL = f"""
SELECT lang, {_m('sum(like_count)', 'count(*)', 0)} AS avg_likes,
       {_m('sum(retweet_count)', 'count(*)', 0)} AS avg_retweets,
       {_m('sum(reply_count)', 'count(*)', 0)} AS avg_replies, count(*) AS tweet_count
FROM processed_posts GROUP BY lang ORDER BY tweet_count DESC
"""

CHART_TOP_TWEETS_SQL = f"""
SELECT username, text, like_count, retweet_count, reply_count, quote_count, {_E} AS total_engagement
FROM processed_posts ORDER BY total_engagement DESC, tweet_id, created_at LIMIT 20
"""

CHART_LANGUAGE_COUNT_SQL = """
SELECT lang, count(*) AS tweet_count FROM processed_posts GROUP BY lang ORDER BY tweet_count DESC
"""

CHART_LANGUAGE_TREND_SQL = """
SELECT substr(created_at, 1, 10) AS tweet_date, lang, count(*) AS tweet_count
FROM processed_posts GROUP BY 1, 2 ORDER BY tweet_date DESC, tweet_count DESC
"""

CHART_HASHTAG_ENGAGEMENT_SQL = f"""
SELECT hashtags, count(*) AS tweet_count, CAST(sum({_E}) AS BIGINT) AS total_engagement,
       {_m(f'sum({_E})', 'count(*)', 0)} AS avg_engagement
FROM processed_posts WHERE hashtags IS NOT NULL AND hashtags <> ''
GROUP BY hashtags ORDER BY total_engagement DESC, hashtags LIMIT 30
"""

CHART_TOP_USERS_SQL = f"""
SELECT username, count(*) AS tweet_count, CAST(sum({_E}) AS BIGINT) AS total_engagement,
       {_m(f'sum({_E})', 'count(*)', 0)} AS avg_engagement
FROM processed_posts GROUP BY username ORDER BY total_engagement DESC, username LIMIT 50
"""

CHART_USER_TOTALS_SQL = """
SELECT count(DISTINCT username) AS unique_users, count(*) AS total_tweets FROM processed_posts
"""

LANGUAGE_SHARE_SQL = """
SELECT lang, count(*) AS tweet_count,
       count(*) * 100.0 / (SELECT count(*) FROM processed_posts) AS percentage
FROM processed_posts GROUP BY lang
"""

TWEETS_PER_USER_SQL = """
SELECT count(DISTINCT username) AS unique_users, count(*) AS total_tweets,
       CASE WHEN count(DISTINCT username) > 0
            THEN count(*) / count(DISTINCT username) END AS avg_tweets_per_user
FROM processed_posts
"""

DAILY_LIKES_SQL = """
SELECT substr(created_at, 1, 10) AS date, CAST(sum(like_count) AS BIGINT) AS daily_likes
FROM processed_posts GROUP BY 1
"""

SINGLE_HASHTAG_ENGAGEMENT_SQL = f"""
WITH tags AS (
  SELECT DISTINCT rid, trim(t, ' \t\n\r') AS hashtag, eng FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(hashtags, ',')) AS t, {_E} AS eng
    FROM processed_posts WHERE hashtags IS NOT NULL)
  WHERE trim(t, ' \t\n\r') <> '')
SELECT hashtag, count(*) AS tweet_count, avg(eng) AS avg_engagement
FROM tags GROUP BY hashtag ORDER BY tweet_count DESC, hashtag LIMIT 50
"""

LOW_VOLUME_HOURS_SQL = """
WITH h AS (
  SELECT strptime(substr(created_at, 1, 13), '%Y-%m-%dT%H') AS ts, count(*) AS n
  FROM processed_posts
  WHERE regexp_full_match(substr(created_at, 1, 13), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}')
    AND try_strptime(substr(created_at, 1, 13), '%Y-%m-%dT%H') IS NOT NULL
  GROUP BY 1),
span AS (SELECT unnest(generate_series((SELECT min(ts) FROM h), (SELECT max(ts) FROM h),
                                       INTERVAL 1 HOUR)) AS ts)
SELECT strftime(span.ts, '%Y-%m-%dT%H') AS hour, coalesce(h.n, 0) AS tweet_count
FROM span LEFT JOIN h ON span.ts = h.ts WHERE coalesce(h.n, 0) < 10 ORDER BY hour
"""

FILTERED_SLICE_SQL = """
SELECT * FROM processed_posts
"""

PRUNED_COUNT_SQL = """
SELECT count(*) AS row_count FROM processed_posts
WHERE year = 2026 AND month = 6 AND created_at > '2026-06-15'
"""


def share_and_rate_kpis(posts: DataFrame) -> DataFrame:
    """The dashboard's share and rate cards as one long table: one
    ``language_share`` row per language (percentage of all rows) and one
    ``tweets_per_user`` row (rows per distinct username).

    Columns: ``kpi, lang, value``; both parts are aggregates that combine
    map-side.
    """
    shares = language_share(posts).select(F.lit("language_share").alias("kpi"), "lang",
                                          F.col("percentage").alias("value"))
    rate = tweets_per_user(posts).select(F.lit("tweets_per_user").alias("kpi"),
                                         F.lit(None).cast("string").alias("lang"),
                                         F.col("avg_tweets_per_user").alias("value"))
    return shares.unionByName(rate)
