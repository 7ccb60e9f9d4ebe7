"""Small hand-built inputs for tests. All names, texts and IDs are made up."""

from __future__ import annotations

import copy
import datetime as dt
import json

from postlake.schema import LANDED_FILES, STORED

# Made up for the tests: a record that passes every rule.
VALID = {
    "id": "2046881357790123456",
    "text": "Ferry delayed by fog, next one at noon",
    "created_at": "2026-03-08T05:40:17.000Z",
    "author_id": "730184265",
    "username": "harbour_notes",
    "lang": "en",
    "public_metrics": {"like_count": 31, "retweet_count": 7, "reply_count": 4, "quote_count": 1},
    "hashtags": ["ferry", "Fog"],
}

LANDED_AT = dt.datetime(2026, 3, 8, 6, 0, 0, tzinfo=dt.timezone.utc)


def record(**changes):
    """The valid record with some fields replaced; a value of ``...`` removes the field."""
    rec = copy.deepcopy(VALID)
    for k, v in changes.items():
        if v is ...:
            rec.pop(k, None)
        else:
            rec[k] = v
    return rec


def metrics(**changes):
    m = dict(VALID["public_metrics"])
    for k, v in changes.items():
        if v is ...:
            m.pop(k, None)
        else:
            m[k] = v
    return m


def landed(spark, files: dict[str, list | str], landed_at=LANDED_AT):
    """A landed-files table: ``{raw_key: records or raw body text}``."""
    rows = []
    for i, (key, body) in enumerate(files.items()):
        text = body if isinstance(body, str) else json.dumps(body, ensure_ascii=False, indent=2)
        rows.append((key, "test-bucket", landed_at + dt.timedelta(minutes=i), text))
    return spark.createDataFrame(rows, LANDED_FILES)


def posts(spark, rows: list[dict]):
    """A processed-posts table from partial rows (missing columns get defaults)."""
    base = {"tweet_id": "1000000000000000001", "username": "u", "user_id": "10000001",
            "text": "t", "like_count": 0, "retweet_count": 0, "reply_count": 0, "quote_count": 0,
            "hashtags": "", "lang": "en", "created_at": "2026-06-01T00:00:00.000Z",
            "batch_id": "a" * 32, "batch_datetime": "2026-06-01 06:00:00",
            "year": 2026, "month": 6, "day": 1}
    full = [tuple({**base, **r}[f.name] for f in STORED.fields) for r in rows]
    return spark.createDataFrame(full, STORED)
