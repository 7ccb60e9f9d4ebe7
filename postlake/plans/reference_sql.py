"""Helpers for writing the reference SQL kept beside each query.

Each analytics query in this package has a plain-SQL statement of what it
returns, written for DuckDB over the same tables (registered as views under
their table names). The tests run both and compare. These helpers spell out
the shared pieces: engagement, post date and exact half-away-from-zero means.
"""

from __future__ import annotations

ENG = "(like_count + retweet_count + reply_count + quote_count)"


def mean_sql(total: str, count: str, places: int) -> str:
    """Exact ``total / count`` rounded half away from zero, as a DOUBLE."""
    scale = 10 ** places
    s = f"CAST({total} AS HUGEINT)"
    q = f"((2 * abs({s}) * {scale} + {count}) // (2 * {count}))"
    return f"(CAST(sign({s}) * {q} AS DOUBLE) / {scale})"
