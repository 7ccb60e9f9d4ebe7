"""Writers and readers of the lake zones: round trips and idempotent batches."""

from __future__ import annotations

import os
import pathlib

import pytest
from postlake.sinks import exports as EX

from .builders import posts

# Made-up rows with awkward text: commas, quotes, newlines, leading spaces, emoji.
ROWS = [
    {"tweet_id": "1000000000000000001", "text": 'He said "hi", then\nleft', "batch_id": "a" * 32,
     "batch_datetime": "2026-06-01 06:00:00", "hashtags": "AI,Tech", "like_count": 5},
    {"tweet_id": "1000000000000000002", "text": "  leading spaces 😀 ünï", "batch_id": "a" * 32,
     "batch_datetime": "2026-06-01 06:00:00", "hashtags": "", "lang": None},
    {"tweet_id": "1000000000000000003", "text": "other batch, same day", "batch_id": "b" * 32,
     "batch_datetime": "2026-06-01 12:00:00", "hashtags": None},
    {"tweet_id": "1000000000000000004", "text": "next month", "batch_id": "c" * 32,
     "batch_datetime": "2026-07-02 00:00:00", "created_at": "2026-06-30T23:00:00.000Z",
     "year": 2026, "month": 7, "day": 2},
]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_empty_csv_export_writes_nothing(spark, scratch):
    assert EX.export_csv(posts(spark, ROWS).limit(0), f"{scratch}/none") is False
    assert not os.path.exists(f"{scratch}/none")
