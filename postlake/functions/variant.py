"""Typed access to JSON values held as Spark VARIANT, as SQL expression text.

Landed records arrive as JSON text of uneven quality: an ID may be a number, a
counter a string, a list a plain string. Parsing into VARIANT keeps the JSON
type of every value, so each rule can tell an absent field from a JSON null
from a value of the wrong type.

The helpers return Spark SQL expression text. Rules are composed as text and
turned into a Column with one ``F.expr`` call per stage, so building a plan
costs a handful of calls into the JVM however many rules there are.
"""

from __future__ import annotations

ABSENT = "absent"
NULL = "VOID"
STRING = "STRING"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def member(record: str, path: str) -> str:
    """The VARIANT at ``path`` (``$.a.b``); NULL when absent or not reachable."""
    return f"try_variant_get({record}, '{path}', 'variant')"


def kind_of(value: str) -> str:
    """``absent``, ``VOID`` (JSON null) or the JSON type (``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``OBJECT<...>``, ``ARRAY<...>``)."""
    return f"coalesce(schema_of_variant({value}), '{ABSENT}')"


def text_of(record: str, path: str) -> str:
    """A string's text, or the JSON text of any other value (NULL for JSON null)."""
    return f"try_variant_get({record}, '{path}', 'string')"


def is_string(kind: str) -> str:
    return f"({kind} = '{STRING}')"


def is_object(kind: str) -> str:
    return f"startswith({kind}, 'OBJECT')"


def is_array(kind: str) -> str:
    return f"startswith({kind}, 'ARRAY')"


def as_string(kind: str, text: str) -> str:
    """The value when it is a JSON string, else NULL (numbers are not turned into text)."""
    return f"CASE WHEN {is_string(kind)} THEN {text} END"


def whole_number(kind: str, text: str) -> tuple[str, str]:
    """``(is_whole, bigint value)`` of a counter from its kind and text.

    Whole numbers are JSON integers, integral decimals or doubles (``5.0``,
    ``1e3``) and strings of ASCII digits. A whole number too large for a
    bigint has ``is_whole`` true and a NULL value. The text of a JSON number
    is its canonical rendering, so the numeric value is read from it.
    """
    as_double = f"try_cast({text} AS DOUBLE)"
    integral = (f"((startswith({kind}, 'DECIMAL') OR {kind} IN ('DOUBLE', 'FLOAT'))"
                f" AND {as_double} % 1.0 = 0.0)")
    digits = f"({is_string(kind)} AND {text} RLIKE {sql_string(r'\A[0-9]+\z')})"
    is_whole = f"coalesce({kind} = 'BIGINT' OR {integral} OR {digits}, false)"
    value = (f"CASE WHEN {kind} = 'BIGINT' OR {digits} THEN try_cast({text} AS BIGINT) "
             f"WHEN {integral} THEN try_cast({as_double} AS BIGINT) END")
    return is_whole, value


def string_list(kind: str, items: str, var: str = "e") -> tuple[str, str]:
    """``(is_string_list, array<string>)`` of a JSON list whose elements are all
    strings, else ``(false, NULL)``. ``items`` is the list as ``array<variant>``."""
    ok = (f"coalesce({is_array(kind)} AND "
          f"forall({items}, {var} -> schema_of_variant({var}) = '{STRING}'), false)")
    values = f"CASE WHEN {ok} THEN transform({items}, {var} -> try_variant_get({var}, '$', 'string')) END"
    return ok, values


def render(kind: str, text: str, limit: int = 100) -> str:
    """A value as shown in reports: ``N/A`` when absent, ``null`` for JSON null,
    a string's own text or another value's JSON, cut to ``limit`` characters."""
    return (f"CASE WHEN {kind} = '{ABSENT}' THEN 'N/A' WHEN {kind} = '{NULL}' THEN 'null' "
            f"ELSE substring({text}, 1, {limit}) END")
