"""A plain-Python statement of the record rules, used to check the Spark rules.

It reads each landed body with ``json.loads`` and applies the rules field by
field, one record at a time. It is slow and simple on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import re

COUNTERS = ["like_count", "retweet_count", "reply_count", "quote_count"]
_CREATED = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{3})?(Z|[+-](\d{2}):(\d{2}))",
                      re.ASCII)
_BATCH_DT = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", re.ASCII)
MISSING = object()


def records(body: str):
    """``None`` for an unreadable body, else the list of records."""
    try:
        doc = json.loads(body)
        if isinstance(doc, list):
            return doc
    except ValueError:
        pass
    out = []
    for line in re.split(r"\r?\n", body):
        if not line.strip():
            continue
        try:
            out.append(json.loads(line))
        except ValueError:
            return None
    return out


def get(rec, name):
    if isinstance(rec, dict) and name in rec:
        return rec[name]
    return MISSING


def whole(v):
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        return True, v
    if isinstance(v, float):
        return (v.is_integer(), int(v)) if v == v and abs(v) != float("inf") else (False, None)
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return True, int(v)
    return False, None


def real_time(m, year_at=1) -> bool:
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    if y < 1:
        return False
    try:
        dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return False
    return True


def _iso_instant(text: str) -> bool:
    try:
        dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return False
    return True


def rule_results(rec) -> dict[str, bool]:
    vals = {n: get(rec, n) for n in ["id", "text", "created_at", "author_id", "username",
                                     "lang", "public_metrics", "hashtags"]}
    pm = vals["public_metrics"]
    counters = {c: (get(pm, c) if isinstance(pm, dict) else MISSING) for c in COUNTERS}
    wholes = {c: whole(v) if v is not MISSING else (False, None) for c, v in counters.items()}
    strings = all(isinstance(vals[n], str) for n in ["id", "text", "created_at", "author_id", "username"])
    lang, tags = vals["lang"], vals["hashtags"]
    out = {}
    out["required"] = (strings and isinstance(pm, dict) and all(w for w, _ in wholes.values())
                       and (lang is MISSING or isinstance(lang, str))
                       and (tags is MISSING or isinstance(tags, list)))
    out["metric_range"] = not any(w and (v is None or not 0 <= v <= 10_000_000)
                                  for w, v in wholes.values())
    i = vals["id"]
    out["id"] = isinstance(i, str) and len(i) >= 10 and all(ch.isdecimal() for ch in i)
    t, u = vals["text"], vals["username"]
    out["text"] = isinstance(t, str) and 1 <= len(t) <= 500
    out["username"] = isinstance(u, str) and 1 <= len(u) <= 50
    out["lengths"] = out["text"] and out["username"]
    c = vals["created_at"]
    m = _CREATED.fullmatch(c) if isinstance(c, str) else None
    out["created_at"] = bool(m) and real_time(m) and _iso_instant(c)
    out["lang"] = lang is MISSING or (isinstance(lang, str) and 2 <= len(lang) <= 5 and lang.isalpha())
    out["hashtags"] = tags is MISSING or (isinstance(tags, list) and all(
        isinstance(x, str) and len(x) > 0 for x in tags))
    out["author_id"] = isinstance(vals["author_id"], str)
    out["metrics_object"] = isinstance(pm, dict)
    for cname, (w, v) in wholes.items():
        out[cname] = w and v is not None and 0 <= v <= 10_000_000
    fields_ok = ["id", "text", "created_at", "author_id", "username", "lang", "metrics_object",
                 *COUNTERS, "hashtags"]
    out["valid"] = all(out[f] for f in fields_ok)
    return out


def errors(rec) -> list[tuple[str, str | None]]:
    """(field, sub_field) of each failure in report order."""
    r = rule_results(rec)
    out = [(f, None) for f in ["id", "text", "created_at", "author_id", "username", "lang"] if not r[f]]
    if not r["metrics_object"]:
        out.append(("public_metrics", None))
    else:
        out += [("public_metrics", c) for c in COUNTERS if not r[c]]
    if not r["hashtags"]:
        out.append(("hashtags", None))
    return out


def flat_ok(rec) -> bool:
    """The flat-stage schema rule."""
    strings = all(isinstance(get(rec, n), str) for n in ["id", "username", "author_id", "text", "created_at"])
    pm = get(rec, "public_metrics")
    if not (strings and isinstance(pm, dict)):
        return False
    for c in COUNTERS:
        v = get(pm, c)
        w, n = whole(v) if v is not MISSING else (False, None)
        if not (w and n is not None and n >= 0 and n < 2 ** 63):
            return False
    lang, tags = get(rec, "lang"), get(rec, "hashtags")
    if not (lang is MISSING or isinstance(lang, str)):
        return False
    return tags is MISSING or (isinstance(tags, list) and all(isinstance(x, str) for x in tags))


def batch_id_ok(b) -> bool:
    return isinstance(b, str) and re.fullmatch(r"[0-9a-f]{32}", b) is not None


def batch_datetime_ok(b) -> bool:
    m = _BATCH_DT.fullmatch(b) if isinstance(b, str) else None
    return bool(m) and real_time(m)
