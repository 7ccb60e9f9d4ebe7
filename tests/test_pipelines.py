"""Pipelines and approximate aggregates against brute-force statements."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from postlake import jobs
from postlake.sources import tables as T


def _posts(folder):
    return pq.read_table(os.path.join(folder, "processed_posts.parquet")).to_pylist()


def test_percentiles_are_ranks_within_one_percent(spark, sf001):
    groups = defaultdict(list)
    for r in _posts(sf001):
        groups[r["lang"]].append(r["like_count"] + r["retweet_count"] + r["reply_count"] + r["quote_count"])
    got = {r.lang: r for r in jobs.engagement_percentiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for lang, values in groups.items():
        values.sort()
        n = len(values)
        row = got[lang]
        assert row.tweet_count == n and row.p50 <= row.p90 <= row.p99
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(0.01 * n, 0), (lang, q)


def test_approximate_users_within_five_percent(spark, sf001):
    rows = _posts(sf001)
    exact = len({r["username"] for r in rows})
    got = jobs.approx_unique_users(spark, sf001).collect()[0]
    assert got.total_tweets == len(rows)
    assert abs(got.unique_users - exact) <= 0.05 * exact


def test_registered_views_resolve_in_sql(spark, sf0001):
    counts = {r.view_name: r.row_count for r in jobs.register_views(spark, sf0001).collect()}
    for name, n in counts.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").collect()[0][0] == n


def test_batch_summary_matches_plain_python(spark, sf001):
    import re
    from decimal import ROUND_HALF_UP, Decimal
    rows = _posts(sf001)
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r["batch_id"]].append(r)
    got = {r.batch_id: r for r in jobs.batch_summary(spark, sf001).collect()}
    assert set(got) == set(by_batch)
    for bid, rs in by_batch.items():
        g = got[bid]
        n = len(rs)
        assert g.total_tweets == n
        assert g.total_engagement == sum(r["like_count"] + r["retweet_count"] + r["reply_count"]
                                         + r["quote_count"] for r in rs)
        for col, name in [("like_count", "avg_likes"), ("quote_count", "avg_quotes")]:
            exact = Decimal(sum(r[col] for r in rs)) / Decimal(n)
            assert g[name] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert g.max_likes == max(r["like_count"] for r in rs)
        langs = defaultdict(int)
        for r in rs:
            langs[r["lang"] if r["lang"] is not None else "unknown"] += 1
        assert g.language_distribution == dict(langs)
        tags = defaultdict(int)
        for r in rs:
            for t in (r["hashtags"] or "").split(",") if r["hashtags"] is not None else []:
                t = re.sub(r"^\s+|\s+$", "", t)
                if t:
                    tags[t] += 1
        want = sorted(tags.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [(t.tag, t["count"]) for t in g.top_hashtags] == want


def test_dashboard_refresh_equals_the_single_datasets(spark, sf001):
    import json as _json
    got = defaultdict(list)
    for r in jobs.dashboard_refresh(spark, sf001).collect():
        got[r.dataset].append((r.position, _json.loads(r.row)))
    for name in ["chart_daily_count", "chart_hourly_count", "chart_language_engagement",
                 "chart_language_count", "chart_language_trend", "chart_top_hashtags",
                 "chart_hashtag_engagement", "chart_top_users", "chart_user_totals"]:
        want = getattr(jobs, name)(spark, sf001)
        rows = [r.asDict() for r in want.collect()]
        mine = [d for _, d in sorted(got[name], key=lambda x: x[0])]
        key = lambda d: _json.dumps(d, sort_keys=True)
        assert sorted(map(key, mine)) == sorted(map(key, rows)), name
    assert len(got["chart_top_tweets"]) == 20
