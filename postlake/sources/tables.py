"""Load the lake's tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A pattern matching the table's Parquet file or folder, for streaming
    sources (which need a folder or a glob, not a single file)."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; known tables are read with their declared schema,
    so no inference pass runs and later projections prune the scan."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def processed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "processed_posts")


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "landed_files")


def handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "handoffs")


def lake_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "lake_objects")
