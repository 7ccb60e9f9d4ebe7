"""Erases authors from the raw and the processed zone.

::

    <root>/processed/year=/month=/day=/   stored posts without the authors' rows
    <root>/raw/place=kept/                landed files without the authors' records
    <root>/raw/place=set_aside/           unreadable files that name an author, for a person to look at

The cleaned zones are new folders; deleting the old ones is left to the caller.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.schema import LANDED_FILES, PARTITION_COLUMNS, STORED
from postlake.sources import landed as L

_GAP = re.compile(r"[\s,]*")
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)


def _array_items(body: str) -> list[str] | None:
    """The text of each item if ``body`` is one JSON array."""
    at = _GAP.match(body).end()
    if not body.startswith("[", at):
        return None
    items, at = [], _GAP.match(body, at + 1).end()
    while not body.startswith("]", at):
        _, end = _DECODER.raw_decode(body, at)
        items.append(body[at:end])
        at = _GAP.match(body, end).end()
    return items if not body[at + 1:].strip() else None


def without_records(body: str | None, positions: list[int]) -> str | None:
    """``body`` without the records at ``positions``; the others keep their text as it is."""
    if body is None:
        return None
    gone = set(positions)
    items = _array_items(body)
    if items is not None:
        return "[" + ",\n".join(item for i, item in enumerate(items) if i not in gone) + "]"
    lines = [line for line in re.split(r"\r?\n", body) if line.strip()]
    return "\n".join(line for i, line in enumerate(lines) if i not in gone)


def _cut_bodies(body: Column, positions: Column) -> Column:
    """:func:`without_records` without Arrow: Python gets 100 files at a time, not thousands of whole bodies."""
    return F.udf(without_records, "string", useArrow=False)(body, positions)


def _listed(value: Column, wanted: list[str]) -> Column:
    return F.coalesce(value.isin(wanted), F.lit(False))


def erase_from_raw(landed: DataFrame, root: str, user_ids: list[str], usernames: list[str]) -> DataFrame:
    """Write landed files without the authors' records; ``item, erased, kept`` for each file that had some.

    A record is the author's if its ``username`` or ``author_id`` is listed.
    An unreadable file whose text holds a listed ID or name is set aside, with
    null counts. Only files with such records are rewritten, in Python, so that
    the other records keep their text.
    """
    def authored(record: Column) -> Column:
        return (_listed(F.try_variant_get(record, "$.username", "string"), usernames)
                | _listed(F.try_variant_get(record, "$.author_id", "string"), user_ids))

    files = L.with_records(L.spread(landed).select(*L.FILE_COLUMNS, "body", F.col("body").alias("own")))
    hits = F.array_compact(F.transform("records", lambda record, i: F.when(authored(record), i)))
    files = files.select(*L.FILE_COLUMNS, "own", "readable", "n_records", hits.alias("hits"))
    names_one = F.lit(False)
    for wanted in [*user_ids, *usernames]:
        names_one = names_one | F.coalesce(F.col("own").contains(wanted), F.lit(False))
    cut = _cut_bodies(F.when(F.size("hits") > 0, F.col("own")), F.col("hits"))
    erased = F.when(F.col("readable"), F.size("hits")).cast("long")
    (files.select(*L.FILE_COLUMNS, F.coalesce(cut, "own").alias("body"), erased.alias("erased"), (F.col("n_records") - erased).alias("kept"),
                  F.when(~F.col("readable") & names_one, "set_aside").otherwise("kept").alias("place"))
     .write.partitionBy("place").parquet(f"{root}/raw"))
    done = landed.sparkSession.read.schema("raw_key string, erased long, kept long, place string").parquet(f"{root}/raw")
    return done.where("erased > 0 OR place = 'set_aside'").select(F.col("raw_key").alias("item"), "erased", "kept")


def erase_from_processed(posts: DataFrame, root: str, user_ids: list[str], usernames: list[str]) -> DataFrame:
    """Write stored posts without the authors' rows; ``item, erased, kept`` for each batch that had some."""
    authored = _listed(F.col("user_id"), user_ids) | _listed(F.col("username"), usernames)
    (posts.where(~authored).hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{root}/processed"))
    return (posts.groupBy(F.col("batch_id").alias("item")).agg(F.count_if(authored).alias("erased"), F.count_if(~authored).alias("kept"))
            .where("erased > 0"))


def erase_authors(posts: DataFrame, landed: DataFrame, root: str, user_ids: list[str], usernames: list[str]) -> DataFrame:
    """Erase the authors from both zones, written anew under ``root``; where they were found.

    Returns ``zone, item, erased, kept``: the rows removed and left in each
    batch of the processed zone and in each file of the raw zone. IDs and names
    compare exactly. Texts of others that mention an author stay.
    """
    processed = erase_from_processed(posts, root, user_ids, usernames).select(F.lit("processed").alias("zone"), "*")
    return processed.unionByName(erase_from_raw(landed, root, user_ids, usernames).select(F.lit("raw").alias("zone"), "*"))


def read_cleaned(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored posts and the landed files that :func:`erase_authors` left."""
    files = spark.read.schema(T.StructType([*LANDED_FILES.fields, T.StructField("place", T.StringType())])).parquet(f"{root}/raw")
    return spark.read.schema(STORED).parquet(f"{root}/processed"), files.where("place = 'kept'").drop("place")
