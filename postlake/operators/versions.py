"""The current post table as numbered versions, each readable for good.

::

    <path>/load_id=<load>/part=<n>/   merged posts of one commit
    <path>/_versions/                 one file per version, naming the load and its parts

A commit writes the parts of the table that its posts fall in and then adds one
file to ``_versions``. Until that file is there, no reader sees the commit.
Files are never changed, so a version reads the same after later ones. One
writer at a time may commit to a table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.loads import LOAD_ID, new_load_id
from postlake.operators.merge import PART, merge_latest_posts, with_part
from postlake.schema import STORED
from postlake.session import path_exists

# A month of posts falls in every part, so few parts do.
PARTS = 32
_VERSIONS = "_versions"
_COMMIT = f"version long, label string, digest string, {LOAD_ID} string, parts array<int>, shape string"


def read_commits(spark: SparkSession, path: str) -> list[Row]:
    """The commits of the table at ``path``, oldest first: one small row for each version."""
    if not path_exists(spark, f"{path}/{_VERSIONS}"):
        return []
    return spark.read.schema(_COMMIT).parquet(f"{path}/{_VERSIONS}").orderBy("version").collect()


def _shape(commit: Row) -> T.StructType:
    return T.StructType.fromJson(json.loads(commit["shape"]))


def _read(spark: SparkSession, path: str, commits: list[Row], only: set[int] | None = None) -> DataFrame:
    """The table after the last of ``commits``, or only some parts of it."""
    shape = _shape(commits[-1]) if commits else STORED
    newest = {part: commit[LOAD_ID] for commit in commits for part in commit["parts"]}
    folders = [f"{path}/{LOAD_ID}={load}/{PART}={part}" for part, load in newest.items() if only is None or part in only]
    return spark.read.schema(shape).parquet(*folders) if folders else spark.createDataFrame([], shape)


def _digest(rows: DataFrame) -> str:
    """A digest of all rows in any order; JSON text keeps null apart from an empty text."""
    row = F.xxhash64(F.to_json(F.struct(*sorted(rows.columns)))).cast("decimal(38, 0)")
    return "{} rows, {}".format(*rows.agg(F.count("*"), F.sum(row)).first())


def commit_posts(updates: DataFrame, path: str, label: str) -> int | None:
    """Merge ``updates`` into the table at ``path`` as a new version, and return its number.

    Posts merge as in :func:`postlake.operators.merge.merge_latest_posts`. No
    version is made, and None returned, without rows or if the last commit under
    ``label`` held the same rows. Columns that the table lacks are added; they
    are null in earlier posts.
    """
    spark = updates.sparkSession
    commits = read_commits(spark, path)
    digest = _digest(updates)
    if updates.isEmpty() or digest in [c["digest"] for c in commits if c["label"] == label][-1:]:
        return None
    known = _shape(commits[-1]) if commits else STORED
    shape = T.StructType([*known.fields, *(f for f in updates.schema.fields if f.name not in known.names)])
    parts = sorted(r[0] for r in with_part(updates, PARTS).select(PART).distinct().collect())
    current = _read(spark, path, commits, set(parts))

    def filled(rows: DataFrame) -> DataFrame:
        return rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in shape))

    merged = merge_latest_posts(filled(current), filled(updates), shape.names, PARTS)
    load = new_load_id()
    (merged.withColumn(LOAD_ID, F.lit(load))
     .write.mode("append").partitionBy(LOAD_ID, PART).parquet(path))
    version = commits[-1]["version"] + 1 if commits else 1
    note = spark.createDataFrame([(version, label, digest, load, parts, shape.json())], _COMMIT)
    note.coalesce(1).write.mode("append").parquet(f"{path}/{_VERSIONS}")
    return version


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The table as ``version`` left it, with that number as the first column; no rows if there is none."""
    commits = [c for c in read_commits(spark, path) if c["version"] <= version]
    if not commits or commits[-1]["version"] != version:
        commits = []
    rows = _read(spark, path, commits)
    return rows.select(F.lit(version).cast("long").alias("version"), *rows.columns)


def read_as_of(spark: SparkSession, path: str, label: str) -> DataFrame:
    """The table after the last commit whose label is ``label`` or sorts before it."""
    return read_version(spark, path, max((c["version"] for c in read_commits(spark, path) if c["label"] <= label), default=0))


def commit_months(posts: DataFrame, path: str) -> None:
    """Commit stored posts month by month, each under the label ``YYYY-MM``."""
    months = posts.select("year", "month").where("year IS NOT NULL AND month IS NOT NULL").distinct().orderBy("year", "month")
    for year, month in months.collect():
        commit_posts(posts.where((F.col("year") == year) & (F.col("month") == month)), path, f"{year:04d}-{month:02d}")
