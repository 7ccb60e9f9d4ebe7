"""Laws of the merge, replay, sampling, maintenance and summary operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlake.operators import maintenance as MT
from postlake.operators import merge as MG
from postlake.operators import replay as RP
from postlake.operators import summary as SM
from postlake.plans import catalog as Q
from postlake.plans import views as W
from postlake.schema import LAKE_OBJECTS, STORED_COLUMNS
from postlake.sources import landed as L

from .builders import landed, posts, record

UPDATES = [
    {"tweet_id": "1", "like_count": 5, "batch_id": "a" * 32, "batch_datetime": "2026-06-01 06:00:00"},
    {"tweet_id": "1", "like_count": 9, "batch_id": "b" * 32, "batch_datetime": "2026-06-02 06:00:00"},
    {"tweet_id": "1", "like_count": 7, "reply_count": 4, "batch_id": "b" * 32,
     "batch_datetime": "2026-06-02 06:00:00"},
    {"tweet_id": "2", "like_count": 1, "batch_id": "a" * 32, "batch_datetime": "2026-06-01 06:00:00"},
]


def test_merge_keeps_latest_and_is_idempotent(spark):
    rows = posts(spark, UPDATES)
    once = MG.merge_latest_posts(None, rows)
    got = {r.tweet_id: r for r in once.collect()}
    assert (got["1"].like_count, got["1"].reply_count, got["1"].batch_id) == (9, 4, "b" * 32)
    twice = MG.merge_latest_posts(once, rows)
    assert sorted(map(tuple, twice.select(*STORED_COLUMNS).collect())) == \
        sorted(map(tuple, once.select(*STORED_COLUMNS).collect()))
    reversed_rows = posts(spark, list(reversed(UPDATES)))
    assert sorted(map(tuple, MG.merge_latest_posts(None, reversed_rows).collect())) == \
        sorted(map(tuple, once.collect()))


def test_sample_is_seeded_and_distinct(spark):
    recs = L.explode_records(L.parse_bodies(landed(spark, {"k": [record(id=str(10**12 + i))
                                                                 for i in range(30)]})))
    a = RP.sample_batch(recs, 20, seed=1).collect()
    assert a == RP.sample_batch(recs, 20, seed=1).collect()
    assert len({(r.raw_key, r.pos) for r in a}) == 20
    assert len(RP.sample_batch(recs, 100, seed=1).collect()) == 30


def test_retention_cutoff_is_strict(spark, scratch):
    now = dt.datetime(2026, 7, 1)
    utc = dt.timezone.utc
    objs = spark.createDataFrame([
        ("tweets/a", "b1", 10, (now - dt.timedelta(days=30)).replace(tzinfo=utc), "STANDARD"),
        ("tweets/b", "b1", 20, (now - dt.timedelta(days=30, seconds=1)).replace(tzinfo=utc), "STANDARD"),
        ("raw/c", "b2", 30, (now - dt.timedelta(days=90)).replace(tzinfo=utc), "GLACIER"),
    ], LAKE_OBJECTS)
    got = {r.bucket: r for r in MT.retention_cleanup(objs, now=now).collect()}
    assert (got["b1"].candidate_count, got["b1"].candidate_bytes, got["b1"].deleted_count) == (1, 20, 0)
    log = f"{scratch}/deleted.txt"

    def deleter(rows):
        with open(log, "a") as out:
            out.writelines(f"{r.object_key}\n" for r in rows)

    done = {r.bucket: r for r in MT.retention_cleanup(objs, now=now, prefix="tweets/",
                                                      dry_run=False, deleter=deleter).collect()}
    assert open(log).read().split() == ["tweets/b"]
    assert done["b1"].deleted_count == 1 and done["b2"].deleted_count == 0
    plan = {r.object_key: r for r in MT.archive_plan(objs, now=now).collect()}
    assert plan["raw/c"].age_days == 90 and plan["raw/c"].action == "keep"
    assert plan["tweets/a"].action == "keep"


def test_engagement_bands_and_trailing_day(spark):
    bands = [0, 1, 100, 101, 1000, 1001, 10000, 10001, 100000, 100001]
    rows = posts(spark, [{"tweet_id": str(i), "like_count": e,
                          "created_at": "2026-06-02T00:00:00.000Z" if i else "2026-06-01T00:00:00.000Z"}
                         for i, e in enumerate(bands)])
    got = {r.engagement_range: r.tweet_count for r in W.engagement_distribution(rows).collect()}
    assert got == {"No Engagement": 1, "1-100": 2, "101-1K": 2, "1K-10K": 2, "10K-100K": 2, "100K+": 1}
    last = Q.last_24_hours(rows).groupBy().agg(F.sum("tweet_count")).collect()[0][0]
    assert last == len(bands)  # the row exactly 24 hours before the newest is kept


def test_batch_summary_top_tags(spark):
    rows = posts(spark, [{"tweet_id": str(i), "hashtags": " a, b ,a,", "lang": None if i else "en"}
                         for i in range(3)])
    s = SM.batch_summary(rows).collect()[0]
    assert [(t.tag, t["count"]) for t in s.top_hashtags] == [("a", 6), ("b", 3)]
    assert s.language_distribution == {"en": 1, "unknown": 2}


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from postlake import jobs
    names = ["stamp_batch", "low_volume_hours", "last_24_hours", "retention_cleanup",
             "archive_plan", "replay_records"]
    utc = {n: sorted(map(str, getattr(jobs, n)(spark, sf0001).collect())) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = {n: sorted(map(str, getattr(jobs, n)(spark, sf0001).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for n in names:
        assert utc[n] == other[n], n


def test_views_offer_decimal_averages(spark, sf0001):
    from postlake.sources import tables as T
    posts = T.processed_posts(spark, sf0001)
    d = W.daily_tweet_summary(posts, numeric="decimal")
    assert dict(d.dtypes)["avg_likes"] == "decimal(15,2)"
    a = {(r.tweet_date, r.lang): float(r.avg_likes) for r in d.collect()}
    b = {(r.tweet_date, r.lang): r.avg_likes for r in W.daily_tweet_summary(posts).collect()}
    assert a == b


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_share_and_rate_kpis(spark, sf0001):
    from postlake import jobs
    rows = jobs.share_and_rate_kpis(spark, sf0001).collect()
    shares = [r.value for r in rows if r.kpi == "language_share"]
    assert abs(sum(shares) - 100.0) < 1e-9
    rate = [r.value for r in rows if r.kpi == "tweets_per_user"]
    t = jobs.tweets_per_user(spark, sf0001).collect()[0]
    assert rate == [t.total_tweets / t.unique_users]


def test_filtered_slice_filters(spark):
    from postlake.plans.dashboard import filtered_slice
    rows = posts(spark, [
        {"tweet_id": "1", "created_at": "2026-06-01T10:00:00.000Z", "lang": "en", "like_count": 5,
         "hashtags": "AI, Tech"},
        {"tweet_id": "2", "created_at": "2026-06-30T00:00:01.000Z", "lang": "es", "like_count": 50,
         "hashtags": "ai,DailyBrief,"},
        {"tweet_id": "3", "created_at": "2026-06-30", "lang": None, "like_count": 10, "hashtags": None},
        {"tweet_id": "4", "created_at": "2026-05-20T23:00:00+07:00", "lang": "en", "like_count": 10,
         "hashtags": "Tech"},
    ])

    def ids(**kw):
        return sorted(r.tweet_id for r in filtered_slice(rows, **kw).collect())

    assert ids() == ["1", "2", "3", "4"]
    assert ids(date_from="2026-06-01", date_to="2026-06-30") == ["1", "3"]
    assert ids(last_days=10, today="2026-07-01") == ["2", "3"]
    assert ids(lang="en") == ["1", "4"]
    assert ids(min_likes=10) == ["2"]
    assert ids(hashtag="Tech") == ["1", "4"]
    assert ids(hashtag="ai") == ["2"]
    assert ids(lang="en", hashtag="Tech", min_likes=6) == ["4"]
