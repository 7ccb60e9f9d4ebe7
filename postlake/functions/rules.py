"""Validation rules as Spark SQL expressions.

Raw rules apply to landed records (nested, straight from JSON); flat rules to
the flattened rows at the processing stage. Each rule is a null-safe boolean
over the JSON atoms of :mod:`postlake.functions.atoms`, so a whole batch is
checked in one projection with no Python in the loop. The rule results are
computed first (``ok_*``); the error list and the ``valid`` flag are built
from them, which keeps every expression small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions import atoms as A
from postlake.functions import variant as V
from postlake.schema import COUNTERS

ExtraRules = dict[str, Callable[[Column], Column]]
"""A caller's own rules by name; each takes a record or row as a struct and gives a condition."""

METRIC_MIN = 0
METRIC_MAX = 10_000_000
ID_MIN_DIGITS = 10
TEXT_MAX = 500
USERNAME_MAX = 50

# ISO 8601 instant accepted for created_at: date, capital T, time, optional
# three-digit fraction, then Z or a signed HH:MM offset.
CREATED_AT_SHAPE = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                    r"(\.[0-9]{3})?(Z|[+-][0-9]{2}:[0-9]{2})\z")
BATCH_ID_SHAPE = r"\A[0-9a-f]{32}\z"
BATCH_DATETIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LANG_SHAPE = r"\A\p{L}{2,5}\z"
ID_SHAPE = r"\A\p{Nd}+\z"

RAW_RULES = ["required", "metric_range", "id", "lengths", "created_at", "lang", "hashtags"]
FLAT_RULES = ["flat_schema", "batch_id", "batch_datetime"]
STRING_FIELDS = ["id", "text", "created_at", "author_id", "username"]

# Error rows in report order: fields, then the counters of public_metrics.
ERRORS = [
    (0, "id", "ok_id", None, "id must be a string of at least 10 decimal digits"),
    (1, "text", "ok_text", None, "text must be a string of 1 to 500 characters"),
    (2, "created_at", "ok_created_at", None,
     "created_at must be an ISO 8601 instant YYYY-MM-DDTHH:MM:SS[.mmm](Z|+HH:MM)"),
    (3, "author_id", "ok_author_id", None, "author_id must be a string"),
    (4, "username", "ok_username", None, "username must be a string of 1 to 50 characters"),
    (5, "lang", "ok_lang", None, "lang must be 2 to 5 letters"),
    (6, "public_metrics", "ok_metrics_object", None, "public_metrics must be an object"),
    *[(7 + i, "public_metrics", f"ok_{c}", c, f"{c} must be a whole number from 0 to 10000000")
      for i, c in enumerate(COUNTERS)],
    (11, "hashtags", "ok_hashtags", None, "hashtags must be a list of non-empty strings"),
]


def _true(expr: str) -> str:
    return f"coalesce({expr}, false)"


def _all(parts: list[str]) -> str:
    return _true("(" + " AND ".join(parts) + ")")


def real_datetime(text: str) -> str:
    """True when a fixed-layout ``YYYY-MM-DD?HH:MM:SS`` prefix names a real
    date and time with year at least 1 (seconds 0-59)."""
    f = [f"cast(substring({text}, {a}, {n}) AS INT)"
         for a, n in [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]]
    return (f"(try_make_timestamp_ntz({', '.join(f)}) IS NOT NULL "
            f"AND {f[0]} >= 1 AND {f[5]} <= 59)")


def real_offset(text: str) -> str:
    """Z, or a signed ``HH:MM`` offset strictly shorter than 24 hours."""
    return (f"(endswith({text}, 'Z') OR (cast(substring({text}, -5, 2) AS INT) * 60 "
            f"+ cast(substring({text}, -2, 2) AS INT) < 1440))")


# ---------------------------------------------------------------- raw rules

def raw_rules(p: str = "") -> dict[str, str]:
    """``ok_<rule>`` for the seven raw rules, plus the per-field results used
    by the error list (``ok_text``, ``ok_username``, ``ok_author_id``,
    ``ok_metrics_object`` and ``ok_<counter>``)."""
    strings = {n: V.is_string(A.kind(n, p)) for n in STRING_FIELDS}
    pm_object = V.is_object(A.kind("public_metrics", p))
    wholes = {c: A.counter_value(c, p) for c in COUNTERS}
    tags_ok, tags = A.tag_list(p)
    text, username = A.string_field("text", p), A.string_field("username", p)
    ident, created = A.string_field("id", p), A.string_field("created_at", p)
    lang = A.string_field("lang", p)
    in_range = {c: f"({v} BETWEEN {METRIC_MIN} AND {METRIC_MAX})" for c, (_, v) in wholes.items()}
    rules = {
        "ok_required": _all(list(strings.values()) + [pm_object]
                            + [w for w, _ in wholes.values()]
                            + [f"({A.absent('lang', p)} OR {V.is_string(A.kind('lang', p))})",
                               f"({A.absent('hashtags', p)} OR {V.is_array(A.kind('hashtags', p))})"]),
        "ok_metric_range": "NOT " + _true("(" + " OR ".join(
            f"({w} AND NOT {_true(in_range[c])})" for c, (w, _) in wholes.items()) + ")"),
        "ok_id": _true(f"({ident} RLIKE {V.sql_string(ID_SHAPE)} "
                       f"AND char_length({ident}) >= {ID_MIN_DIGITS})"),
        "ok_text": _true(f"char_length({text}) BETWEEN 1 AND {TEXT_MAX}"),
        "ok_username": _true(f"char_length({username}) BETWEEN 1 AND {USERNAME_MAX}"),
        "ok_created_at": _true(f"({created} RLIKE {V.sql_string(CREATED_AT_SHAPE)} "
                               f"AND {real_datetime(created)} AND {real_offset(created)})"),
        "ok_lang": f"({A.absent('lang', p)} OR {_true(f'{lang} RLIKE {V.sql_string(LANG_SHAPE)}')})",
        "ok_hashtags": (f"({A.absent('hashtags', p)} OR ({tags_ok} AND "
                        f"{_true(f'forall({tags}, t -> char_length(t) > 0)')}))"),
        "ok_author_id": strings["author_id"],
        "ok_metrics_object": pm_object,
    }
    for c, (w, _) in wholes.items():
        rules[f"ok_{c}"] = f"({w} AND {_true(in_range[c])})"
    return rules


def lengths_rule(p: str = "") -> str:
    return f"({p}ok_text AND {p}ok_username)"


def raw_errors(p: str = "") -> str:
    """``array<struct<ord, field, sub_field, error_message, raw_value>>`` of a
    record's failures in report order; empty when the record is valid. Reads
    the ``ok_`` results."""
    items = []
    for order, field, ok, sub, message in ERRORS:
        failed = f"NOT {p}{ok}"
        if sub is not None:
            failed = f"{p}ok_metrics_object AND {failed}"
        shown = A.render(sub or field, p)
        sub_sql = "CAST(NULL AS STRING)" if sub is None else f"'{sub}'"
        items.append(f"CASE WHEN {failed} THEN named_struct('ord', {order}, 'field', '{field}', "
                     f"'sub_field', {sub_sql}, 'error_message', {V.sql_string(message)}, "
                     f"'raw_value', {shown}) END")
    return "array_compact(array(" + ", ".join(items) + "))"


def raw_valid(p: str = "") -> str:
    """A record passes every raw rule. Reads the ``ok_`` results."""
    return _all([f"{p}{ok}" for _, _, ok, _, _ in ERRORS])


# --------------------------------------------------------------- flat rules

def flat_schema_rule(p: str = "") -> str:
    """Flat-stage schema: string fields, whole non-negative counters, and lang
    and hashtags of the right type after their defaults."""
    parts = [V.is_string(A.kind(n, p)) for n in STRING_FIELDS]
    parts.append(V.is_object(A.kind("public_metrics", p)))
    for c in COUNTERS:
        whole, value = A.counter_value(c, p)
        parts.append(f"({whole} AND {_true(f'{value} >= 0')})")
    parts.append(f"({A.absent('lang', p)} OR {V.is_string(A.kind('lang', p))})")
    parts.append(f"({A.absent('hashtags', p)} OR {A.tag_list(p)[0]})")
    return _all(parts)


def batch_id_rule(col: str) -> str:
    return _true(f"{col} RLIKE {V.sql_string(BATCH_ID_SHAPE)}")


def batch_datetime_rule(col: str) -> str:
    return _true(f"({col} RLIKE {V.sql_string(BATCH_DATETIME_SHAPE)} AND {real_datetime(col)})")


# ------------------------------------------------------------- caller's rules

def passes(row: Column, extra_rules: ExtraRules | None) -> Column:
    """Whether every condition is true for ``row``; null counts as a failure."""
    ok = F.lit(True)
    for rule in (extra_rules or {}).values():
        ok = ok & F.coalesce(rule(row), F.lit(False))
    return ok


def with_extra_rules(checked: Column, extra_rules: ExtraRules) -> Column:
    """A checked record whose ``valid`` and ``errors`` take in the caller's rules on its ``post``."""
    post = checked["post"]
    errors = [F.when(~F.coalesce(rule(post), F.lit(False)), F.struct(
        F.lit(len(ERRORS) + i).alias("ord"), F.lit(name).alias("field"), F.lit(None).cast("string").alias("sub_field"),
        F.lit(f"{name} is not met").alias("error_message"), F.lit("N/A").alias("raw_value")))
        for i, (name, rule) in enumerate(extra_rules.items())]
    return checked.withField("valid", checked["valid"] & passes(post, extra_rules)).withField(
        "errors", F.concat(checked["errors"], F.array_compact(F.array(*errors)))).dropFields("post")
