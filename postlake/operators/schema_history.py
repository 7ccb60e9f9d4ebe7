"""Which fields and JSON types landed records hold, how often and since when."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import materialize
from postlake.sources import landed as L

MEMBERS = "array<struct<path: string, json_type: string>>"


def _json_type(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) or isinstance(value, Decimal) and value == value.to_integral_value():
        return "integer"
    return {str: "string", dict: "object", list: "array"}.get(type(value), "decimal")


def member_types(record: str) -> list[tuple[str | None, str | None]]:
    """Each path and type in a record once, and one pair of nulls for the record itself."""
    found: set[tuple[str | None, str | None]] = {(None, None)}
    values = [(None, json.loads(record, parse_float=Decimal))]
    while values:
        path, value = values.pop()
        if isinstance(value, dict):
            members = [(name if path is None else f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list) and path is not None:
            members = [(f"{path}[]", member) for member in value]
        else:
            continue
        found.update((p, _json_type(member)) for p, member in members)
        values += members
    return list(found)


def raw_schema_history(landed: DataFrame) -> DataFrame:
    """One row per path and JSON type: ``path, json_type, records, share, first_landed, last_landed``.

    A path joins the names from the outside in with ``.``; ``[]`` after a list's
    path stands for its elements. A number of whole value is an ``integer``, any
    other a ``decimal``. A record counts once per path and type, valid or not.
    Unreadable and empty files add nothing; a record that is no object has no
    paths but counts in the share. No list of expected fields is needed.
    """
    records = L.parse_bodies(landed).select("landed_at", F.explode("records").alias("record"))
    members = F.udf(member_types, MEMBERS, useArrow=True)(F.to_json("record"))
    found = (records.select("landed_at", F.explode(members).alias("member")).groupBy("member.path", "member.json_type")
             .agg(F.count("*").alias("records"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")))
    found = materialize(found, "schema-history")
    # Only the pair of nulls has no type: it counts all records.
    total = found.where("json_type IS NULL").agg(F.sum("records")).first()[0]
    return found.where("json_type IS NOT NULL").select(
        "path", "json_type", "records", (F.col("records") / F.lit(total)).alias("share"), "first_landed", "last_landed")
