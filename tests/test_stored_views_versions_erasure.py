"""Stored views, table versions, erasure, restoring and the schema history. All posts and authors are made up for the tests."""

from __future__ import annotations

import glob
import json

from postlake.operators import versions as VS
from postlake.operators.erase import erase_authors, read_cleaned
from postlake.operators.merge import merge_latest_posts
from postlake.operators.schema_history import raw_schema_history
from postlake.plans import view_tables as VT
from postlake.plans.views import VIEWS

from .builders import landed, posts, record


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stored_views_equal_the_views_after_each_refresh(spark, scratch):
    may = posts(spark, [{"month": 5, "like_count": 3, "hashtags": "a"}, {"month": 5, "username": "v", "lang": None}])
    june = posts(spark, [{"like_count": 4, "hashtags": "a"}, {"hashtags": None, "created_at": "2026-06-02T00:00:00Z"}] * 2)
    VT.refresh_views(may, scratch, 2026, 5)
    for _ in range(2):  # a repeated refresh counts once
        report = {r[2]: r[3:] for r in VT.refresh_views(june, scratch, 2026, 6)}
        for name, view in VIEWS.items():
            assert _rows(VT.read_view_table(spark, scratch, name)) == _rows(view(may.unionByName(june))), name
        assert report["hashtag_performance"] == (1, 3, 1)
        assert report["user_performance"] == (2, 6, 1)
    assert [r[0] for r in VT.read_view_table(spark, scratch, "user_performance", ["tweet_count"], 1).collect()] == ["v"]
    assert spark.table("stored_language_trends").count() == 3


def test_versions_stay_readable_and_repeats_make_none(spark, scratch):
    path = f"{scratch}/posts"
    may = posts(spark, [{"tweet_id": "1", "month": 5, "batch_datetime": "2026-05-01 00:00:00"}, {"tweet_id": "2", "month": 5}])
    june = posts(spark, [{"tweet_id": "1", "like_count": 9}, {"tweet_id": "3"}])
    assert VS.commit_posts(may.limit(0), path, "2026-04") is None
    assert VS.commit_posts(may, path, "2026-05") == 1
    assert VS.commit_posts(june.selectExpr("*", "'app' AS source"), path, "2026-06") == 2
    assert VS.commit_posts(may, path, "2026-05") is None
    first, second = (VS.read_version(spark, path, v) for v in (1, 2))
    assert _rows(first.drop("version")) == _rows(merge_latest_posts(None, may))
    assert _rows(second.drop("version", "source")) == _rows(merge_latest_posts(may, june))
    assert {(r["tweet_id"], r["source"]) for r in second.collect()} == {("1", "app"), ("2", None), ("3", "app")}
    assert _rows(VS.read_as_of(spark, path, "2026-05")) == _rows(first)
    assert VS.read_as_of(spark, path, "2026-04").count() == 0 and VS.read_version(spark, path, 7).count() == 0


def test_erasing_removes_the_author_and_nothing_else(spark, scratch):
    other = '{"username": "b", "id": 1.50, "text": "about gone_one, [1]", "author_id": "77"}'
    mine = [json.dumps(record(username="gone_one")), json.dumps(record(author_id=4455)), json.dumps(record(author_id="4455"))]
    files = landed(spark, {"array": f" [{mine[0]},\n{other} , {mine[1]}]", "lines": f"{other}\n\n{mine[2]}\n", "all": f"[{mine[0]}]",
                           "clean": f"[ {other} ]", "broken": '[{"username": "gone_one"', "broken clean": "["})
    table = posts(spark, [{"username": "gone_one"}, {"user_id": "4455", "username": None}, {"text": "gone_one"}, {"batch_id": "b" * 32, "user_id": None}])
    found = _rows(erase_authors(table, files, scratch, ["4455"], ["gone_one"]))
    assert found == sorted([("processed", "a" * 32, 2, 1), ("raw", "array", 2, 1), ("raw", "lines", 1, 1), ("raw", "all", 1, 0),
                            ("raw", "broken", None, None)], key=repr)
    left, raw = read_cleaned(spark, scratch)
    assert left.count() == 2
    assert {r["raw_key"]: r["body"] for r in raw.collect()} == {
        "array": f"[{other}]", "lines": other, "all": "[]", "clean": f"[ {other} ]", "broken clean": "["}
    assert erase_authors(left, raw, f"{scratch}/again", ["4455"], ["gone_one"]).count() == 0


def test_schema_history_counts_paths_and_types_once_per_record(spark):
    files = landed(spark, {"a": '[{"n": 1.0, "t": ["x", 2, null], "o": {"p": {"q": true}}}, {"n": 1.5, "t": []}]', "b": '{"n": 7}\n{"n": null, "n": "s"}',
                           "c": "[", "d": "[]"})
    got = {(r["path"], r["json_type"]): (r["records"], r["share"]) for r in raw_schema_history(files).collect()}
    assert got == {("n", "integer"): (2, 0.5), ("n", "decimal"): (1, 0.25), ("n", "string"): (1, 0.25), ("t", "array"): (2, 0.5),
                   ("t[]", "string"): (1, 0.25), ("t[]", "integer"): (1, 0.25), ("t[]", "null"): (1, 0.25),
                   ("o", "object"): (1, 0.25), ("o.p", "object"): (1, 0.25), ("o.p.q", "boolean"): (1, 0.25)}
    assert raw_schema_history(files.limit(0)).count() == 0
