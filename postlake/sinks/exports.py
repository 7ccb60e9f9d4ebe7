"""Exports of records in JSON and CSV, each to a folder that does not exist yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_json(records: DataFrame, path: str) -> str:
    """Write records as UTF-8 JSON Lines; nested fields, list order, quotes,
    newlines and emoji are kept (non-ASCII is not escaped)."""
    records.write.option("encoding", "UTF-8").json(path)
    return path


# A null is written as \\N, so that it reads back apart from an empty string.
# A text that looks like that gets one more backslash, see csv_texts.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_texts(rows: DataFrame, read: bool = False) -> DataFrame:
    """``rows`` with a backslash put before texts of backslashes and an N, or taken off again on reading."""
    def text(name: str) -> F.Column:
        col = F.col(name)
        other = F.substring(col, F.lit(2), F.length(col)) if read else F.concat(F.lit("\\"), col)
        return F.when(col.rlike(r"\A\\+N\z"), other).otherwise(col)

    return rows.withColumns({f.name: text(f.name) for f in rows.schema if isinstance(f.dataType, T.StringType)})


def export_csv(rows: DataFrame, path: str) -> bool:
    """Write rows as CSV with a header, quoting fields that hold commas, quotes
    or newlines with ``"``. An input without rows writes nothing; returns
    whether anything was written."""
    if rows.isEmpty():
        return False
    csv_texts(rows).write.options(**CSV_OPTIONS).csv(path)
    return True
