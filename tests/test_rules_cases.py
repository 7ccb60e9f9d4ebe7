"""Record rules on hand-built cases: the documented examples and their boundaries."""

from __future__ import annotations

import pytest
from postlake.operators import validate as VAL

from .builders import landed, metrics, record

RAW_CASES = [
    ("valid example", record(), True),
    ("like_count -1", record(public_metrics=metrics(like_count=-1)), False),
    ("like_count 100,000,000", record(public_metrics=metrics(like_count=100_000_000)), False),
    ("all metrics 0", record(public_metrics=metrics(like_count=0, retweet_count=0, reply_count=0,
                                                    quote_count=0)), True),
    ("id 123", record(id="123"), False),
    ("id with letters", record(id="abc123def456"), False),
    ("created_at with space", record(created_at="2026-03-08 05:40:17"), False),
    ("empty text", record(text=""), False),
    ("lang english", record(lang="english"), False),
    ("hashtags a string", record(hashtags="AI,Tech"), False),
    ("hashtags holding ''", record(hashtags=["AI", ""]), False),
    ("lang EN", record(lang="EN"), True),
    # boundaries
    ("metric 10,000,000", record(public_metrics=metrics(quote_count=10_000_000)), True),
    ("metric 10,000,001", record(public_metrics=metrics(quote_count=10_000_001)), False),
    ("id of 9 digits", record(id="123456789"), False),
    ("id of 10 digits", record(id="1234567890"), True),
    ("id of Arabic-Indic digits", record(id="١" * 12), True),
    ("numeric id", record(id=2046881357790123456), False),
    ("text of 500 with emoji", record(text="\U0001F600" * 500), True),
    ("text of 501", record(text="x" * 501), False),
    ("username of 50", record(username="u" * 50), True),
    ("username of 51", record(username="u" * 51), False),
    ("created_at without fraction", record(created_at="2026-03-08T05:40:17Z"), True),
    ("created_at six fraction digits", record(created_at="2026-03-08T05:40:17.123456Z"), False),
    ("created_at +07:00", record(created_at="2026-03-08T05:40:17.000+07:00"), True),
    ("created_at 30 February", record(created_at="2026-02-30T05:40:17.000Z"), False),
    ("created_at offset +23:59", record(created_at="2026-03-08T05:40:17+23:59"), True),
    ("created_at offset +05:75", record(created_at="2026-03-08T05:40:17+05:75"), True),
    ("created_at offset +24:00", record(created_at="2026-03-08T05:40:17+24:00"), False),
    ("created_at year 0000", record(created_at="0000-03-08T05:40:17.000Z"), False),
    ("created_at trailing newline", record(created_at="2026-03-08T05:40:17.000Z\n"), False),
    ("lang absent", record(lang=...), True),
    ("lang null", record(lang=None), False),
    ("lang en-US", record(lang="en-US"), False),
    ("metric 1.5", record(public_metrics=metrics(like_count=1.5)), False),
    ("metric 5.0", record(public_metrics=metrics(like_count=5.0)), True),
    ("metric as digit string", record(public_metrics=metrics(like_count="42")), True),
    ("metric absent", record(public_metrics=metrics(like_count=...)), False),
    ("metrics absent", record(public_metrics=...), False),
    ("hashtags absent", record(hashtags=...), True),
    ("hashtags empty list", record(hashtags=[]), True),
    ("hashtags null", record(hashtags=None), False),
    ("author_id empty string", record(author_id=""), True),
    ("author_id number", record(author_id=730184265), False),
]


@pytest.fixture(scope="module")
def raw_results(spark):
    files = {f"raw/case-{i:02d}.json": [rec] for i, (_, rec, _) in enumerate(RAW_CASES)}
    out = VAL.checked_records(landed(spark, files)).select("raw_key", "valid").collect()
    return {r.raw_key: r.valid for r in out}


@pytest.mark.parametrize("i", range(len(RAW_CASES)), ids=[c[0] for c in RAW_CASES])
def test_raw_case(raw_results, i):
    assert raw_results[f"raw/case-{i:02d}.json"] is RAW_CASES[i][2]


def test_lang_is_lower_cased_and_defaults_filled(spark):
    df = landed(spark, {"k": [record(lang="EN"), record(lang=..., hashtags=...)]})
    rows = VAL.validate_raw(df).orderBy("pos").collect()
    assert [r.lang for r in rows] == ["en", "en"]
    assert rows[1].hashtags == []


def test_two_bad_metrics_give_two_error_rows(spark):
    df = landed(spark, {"k": [record(public_metrics=metrics(like_count=-1, quote_count="x"))]})
    errs = VAL.validation_errors(df).collect()
    assert sorted(e.sub_field for e in errs) == ["like_count", "quote_count"]
    assert all(e.field == "public_metrics" for e in errs)


def test_error_row_values(spark):
    df = landed(spark, {"k": [record(id=12345, text="y" * 600), record(id=..., lang=...,
                                                                         username=...)]})
    errs = {(e.pos, e.field): e for e in VAL.validation_errors(df).collect()}
    assert errs[(0, "id")].tweet_id == "12345" and errs[(0, "id")].raw_value == "12345"
    assert errs[(0, "text")].raw_value == "y" * 100
    assert errs[(1, "id")].tweet_id == "unknown" and errs[(1, "id")].raw_value == "N/A"
    assert (1, "lang") not in errs


def test_json_lines_bodies_are_read(spark):
    import json
    body = "\n".join(json.dumps(r) for r in [record(), record(id="9999999999")]) + "\n\n"
    rows = VAL.validate_raw(landed(spark, {"k": body})).orderBy("pos").collect()
    assert [r.pos for r in rows] == [0, 1]


def test_landed_folder_streams(spark, scratch):
    import json
    import os

    from postlake.sources import landed as L
    from postlake.streaming import jobs as ST
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    for i in range(3):
        with open(os.path.join(src, f"f{i}.json"), "w", encoding="utf-8") as out:
            json.dump([record(id=str(10**12 + i))], out)
    out, ckpt = os.path.join(scratch, "report"), os.path.join(scratch, "ckpt")
    ST.start_quality_report(L.read_landed_folder(spark, src, stream=True, files_per_trigger=1), out, ckpt)
    got = ST.read_quality_report(spark, out).collect()
    assert sorted(r.raw_key for r in got) == ["f0.json", "f1.json", "f2.json"]
    assert all(r.passed for r in got)


def test_raw_values_of_list_and_object_fields(spark):
    df = landed(spark, {"k": [record(hashtags="AI,Tech", public_metrics="lots"),
                              record(hashtags=["AI", ""], public_metrics=metrics(like_count="x"))]})
    errs = {(e.pos, e.field, e.sub_field): e.raw_value for e in VAL.validation_errors(df).collect()}
    assert errs[(0, "hashtags", None)] == "AI,Tech"
    assert errs[(0, "public_metrics", None)] == "lots"
    assert errs[(1, "hashtags", None)].replace(" ", "") == '["AI",""]'
    assert errs[(1, "public_metrics", "like_count")] == "x"
