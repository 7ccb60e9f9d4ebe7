"""The Spark validation agrees record by record with the plain-Python rules."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from postlake import jobs

from . import plain_rules as P

FOLDERS = ["sf0.01", "odd"]


def _landed(folder):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder, "landed_files.parquet")).to_pylist()


def _expected(folder):
    out = {}
    for f in _landed(folder):
        recs = P.records(f["body"])
        for pos, rec in enumerate(recs or []):
            out[(f["raw_key"], pos)] = rec
    return out


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("rule", ["required", "metric_range", "id", "lengths", "created_at", "lang", "hashtags"])
def test_raw_checks(spark, folder, rule):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = {k: P.rule_results(r)[rule] for k, r in _expected(folder).items()}
    got = {(r.raw_key, r.pos): r.ok for r in getattr(jobs, f"check_{rule}")(spark, tables).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if want[k] != got[k]]
    assert not bad, f"{len(bad)} disagreements, e.g. {bad[:3]}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_raw_and_errors(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = _expected(folder)
    valid = {(r.raw_key, r.pos) for r in jobs.validate_raw(spark, tables).select("raw_key", "pos").collect()}
    assert valid == {k for k, r in expected.items() if P.rule_results(r)["valid"]}
    errs = sorted((r.raw_key, r.pos, r.field, r.sub_field or "")
                  for r in jobs.validation_errors(spark, tables).collect())
    want = sorted((k[0], k[1], f, s or "") for k, r in expected.items() for f, s in P.errors(r))
    assert errs == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_report(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.raw_key: r for r in jobs.quality_report(spark, tables).collect()}
    for f in _landed(folder):
        recs = P.records(f["body"])
        r = got[f["raw_key"]]
        assert r.readable == (recs is not None)
        recs = recs or []
        res = [P.rule_results(x) for x in recs]
        valid = [x for x, q in zip(recs, res) if q["valid"]]
        ids = [x["id"] for x in valid]
        assert r.total_tweets == len(recs)
        assert r.valid_tweets == len(valid)
        assert r.invalid_tweets == len(recs) - len(valid)
        assert r.duplicate_count == len(ids) - len(set(ids))
        assert r.null_text_count == sum(1 for q in res if not q["text"])
        assert r.null_metrics_count == sum(1 for x in recs for e in P.errors(x) if e[0] == "public_metrics")
        assert r.passed == (recs is not None and r.invalid_tweets == 0 and r.duplicate_count == 0
                            and f["raw_key"] in got and r.readable)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_warnings(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = set()
    for f in _landed(folder):
        seen = {}
        for pos, rec in enumerate(P.records(f["body"]) or []):
            if not P.rule_results(rec)["valid"]:
                continue
            if rec["id"] in seen:
                want.add((f["raw_key"], pos, seen[rec["id"]]))
            else:
                seen[rec["id"]] = pos
    got = {(r.raw_key, r.pos, r.first_pos) for r in jobs.duplicate_warnings(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_flat_validation(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    bodies = {f["raw_key"]: P.records(f["body"]) for f in _landed(folder)}
    handoffs = pq.read_table(os.path.join(tables, "handoffs.parquet")).to_pylist()
    msgs = {(h["batch_id"], h["raw_key"], h["batch_datetime"]) for h in handoffs}
    want_valid, want_gate = set(), {}
    for bid, key, bdt in msgs:
        recs = bodies.get(key) or []
        ok_batch = P.batch_id_ok(bid) and P.batch_datetime_ok(bdt)
        n = 0
        for pos, rec in enumerate(recs):
            if ok_batch and P.flat_ok(rec):
                want_valid.add((bid, key, pos))
                n += 1
        want_gate[(bid, key)] = (len(recs), n)
    got = {(r.batch_id, r.raw_key, r.pos) for r in jobs.validate_flat(spark, tables).collect()}
    assert got == want_valid
    gate = {(r.batch_id, r.raw_key): (r.total_rows, r.valid_rows)
            for r in jobs.nonempty_gate(spark, tables).collect()}
    assert gate == want_gate


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_digest(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.raw_key: r for r in jobs.quality_digest(spark, tables).collect()}
    for f in _landed(folder):
        recs = P.records(f["body"]) or []
        errs, warns, seen = [], [], set()
        for rec in recs:
            tid = rec.get("id") if isinstance(rec, dict) else None
            tid = "unknown" if tid is None else (tid if isinstance(tid, str) else json.dumps(tid))
            for field, _ in P.errors(rec):
                errs.append((tid, field))
            if P.rule_results(rec)["valid"]:
                if rec["id"] in seen:
                    warns.append("Duplicate tweet ID: " + rec["id"])
                seen.add(rec["id"])
        r = got[f["raw_key"]]
        assert [(e.tweet_id, e.field) for e in r.errors] == errs[:10]
        assert list(r.warnings) == warns[:10]
        assert r.error_count == len(errs) and r.warning_count == len(warns)


def _typed(rec, defaults: bool):
    """A record typed as the raw schema, in plain Python."""
    def text(name):
        v = P.get(rec, name)
        return v if isinstance(v, str) else None
    lang, tags, pm = P.get(rec, "lang"), P.get(rec, "hashtags"), P.get(rec, "public_metrics")
    if defaults and lang is P.MISSING:
        lang = "en"
    elif isinstance(lang, str):
        lang = lang.lower() if defaults else lang
    else:
        lang = None
    if defaults and tags is P.MISSING:
        tags = []
    elif not (isinstance(tags, list) and all(isinstance(t, str) for t in tags)):
        tags = None
    metrics = None
    if isinstance(pm, dict):
        metrics = tuple((lambda w: w[1] if w[0] else None)(P.whole(pm[c]) if c in pm else (False, None))
                        for c in P.COUNTERS)
    return (text("id"), text("text"), text("created_at"), text("author_id"), text("username"),
            lang, metrics, tuple(tags) if tags is not None else None)


def _spark_typed(r):
    m = r.public_metrics
    return (r.id, r.text, r.created_at, r.author_id, r.username, r.lang,
            tuple(m) if m is not None else None,
            tuple(r.hashtags) if r.hashtags is not None else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_and_scan(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = _expected(folder)
    norm = {(r.raw_key, r.pos): _spark_typed(r) for r in jobs.normalize_raw(spark, tables).collect()}
    assert norm == {k: _typed(r, True) for k, r in expected.items()}
    scan = {(r.raw_key, r.pos): _spark_typed(r) for r in jobs.scan_raw_json(spark, tables).collect()}
    assert scan == {k: _typed(r, False) for k, r in expected.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_and_flat_warnings(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = _expected(folder)
    valid = {k: r for k, r in expected.items() if P.rule_results(r)["valid"]}
    flat = {(r.raw_key, r.pos): r for r in jobs.flatten_clean(spark, tables).collect()}
    assert set(flat) == set(valid)
    for k, rec in valid.items():
        f = flat[k]
        t = _typed(rec, True)
        assert (f.tweet_id, f.text, f.created_at, f.user_id, f.username, f.lang) == \
            (t[0], t[1], t[2], t[3], t[4], t[5])
        assert (f.like_count, f.retweet_count, f.reply_count, f.quote_count) == t[6]
        assert f.hashtags == ",".join(t[7])
        assert len(f.batch_id) == 32 and f.batch_datetime[10] == " "
    assert jobs.flatten_export(spark, tables).count() == len(valid)
    vf = {(r.batch_id, r.raw_key, r.pos): r for r in jobs.validate_flat(spark, tables).collect()}
    zero = {(r.batch_id, r.raw_key, r.pos) for r in jobs.zero_engagement_warnings(spark, tables).collect()}
    assert zero == {k for k, r in vf.items()
                    if r.like_count + r.retweet_count + r.reply_count + r.quote_count == 0}
    quote = {(r.batch_id, r.raw_key, r.pos) for r in jobs.quote_reply_warnings(spark, tables).collect()}
    assert quote == {k for k, r in vf.items() if r.quote_count > r.reply_count}


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_gate(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.raw_key: r for r in jobs.quality_gate(spark, tables).collect()}
    for f in _landed(folder):
        recs = P.records(f["body"])
        valid = sum(P.rule_results(r)["valid"] for r in recs or [])
        rate = valid / len(recs) if recs else 0.0
        assert got[f["raw_key"]].valid_rate == pytest.approx(rate)
        assert got[f["raw_key"]].accepted == (rate >= 0.8)
