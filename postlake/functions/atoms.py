"""Flat per-field values ("atoms") read once from a JSON record.

For every field ``f`` of a post record: ``k_f`` (JSON kind) and, for the
scalar fields, ``s_f`` (text). For the tag list: ``a_hashtags``
(``array<variant>``). For each counter ``c`` of ``public_metrics``: ``k_c``
and ``s_c``. The JSON text of the object and list fields is rendered from the
record itself, and only for an error report.
Rules and typed projections refer only to these values, either as top-level
columns (``prefix=""``) or as fields of a struct (``prefix="x."``) inside a
higher-order function over the records of a file.
"""

from __future__ import annotations

from postlake.functions import variant as V
from postlake.schema import COUNTERS, RAW_FIELDS

NESTED_FIELDS = ("public_metrics", "hashtags")
ATOM_NAMES = ([f"k_{n}" for n in RAW_FIELDS]
              + [f"s_{n}" for n in RAW_FIELDS if n not in NESTED_FIELDS] + ["a_hashtags"]
              + [f"{p}_{n}" for n in COUNTERS for p in ("k", "s")])


def atom_struct(record: str) -> str:
    """``named_struct`` of the record itself (``rec``) and all its atoms."""
    parts = [f"'rec', {record}"]
    for name in RAW_FIELDS:
        path = f"$.{name}"
        parts.append(f"'k_{name}', {V.kind_of(V.member(record, path))}")
        if name not in NESTED_FIELDS:
            parts.append(f"'s_{name}', {V.text_of(record, path)}")
    parts.append(f"'a_hashtags', try_variant_get({record}, '$.hashtags', 'array<variant>')")
    for name in COUNTERS:
        path = f"$.public_metrics.{name}"
        parts += [f"'k_{name}', {V.kind_of(V.member(record, path))}",
                  f"'s_{name}', {V.text_of(record, path)}"]
    return "named_struct(" + ", ".join(parts) + ")"


def kind(name: str, p: str = "") -> str:
    return f"{p}k_{name}"


def absent(name: str, p: str = "") -> str:
    return f"({kind(name, p)} = '{V.ABSENT}')"


def string_field(name: str, p: str = "") -> str:
    """The field's value when it is a JSON string, else NULL."""
    return V.as_string(kind(name, p), f"{p}s_{name}")


def counter_value(name: str, p: str = "") -> tuple[str, str]:
    """``(is_whole, bigint value)`` of counter ``name``."""
    return V.whole_number(kind(name, p), f"{p}s_{name}")


def tag_list(p: str = "") -> tuple[str, str]:
    """``(is_string_list, array<string>)`` of the ``hashtags`` field."""
    return V.string_list(kind("hashtags", p), f"{p}a_hashtags")


def render(name: str, p: str = "", limit: int = 100) -> str:
    """A field's value as shown in error reports (object and list fields are
    rendered from the record, ``rec``)."""
    text = (V.text_of(f"{p}rec", f"$.{name}") if name in NESTED_FIELDS else f"{p}s_{name}")
    return V.render(kind(name, p), text, limit)
