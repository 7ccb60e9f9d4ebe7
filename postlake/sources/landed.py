"""Landed raw files: parse bodies into positioned JSON records.

A body is one JSON array of post records, or JSON Lines (one record per
non-blank line). A body that is neither (for example a truncated array) is
unreadable and yields no records. Records keep their position in the file,
counted from 0, because duplicate detection and report ordering depend on it.

Parsing happens per file row, inside the task that reads it; no shuffle is
needed to turn files into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import atoms as A
from postlake.functions import rules as R
from postlake.functions import variant as V
from postlake.schema import COUNTERS

FILE_COLUMNS = ["raw_key", "bucket", "landed_at"]
PARTS_PER_CORE = 4


def _only_value(text: Column, kind: str) -> Column:
    """The one JSON value that ``text`` holds, or NULL if it does not parse or more follows."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>")
    return F.when(F.size(values) == 1, values[0])


def _records_of(body: Column) -> Column:
    """``array<variant>`` of a body's records, or NULL when the body does not parse.

    Every record is a VARIANT of its own, so its size limit holds per record
    and a file may be far larger.
    """
    as_array = _only_value(body, "array<variant>")
    lines = F.filter(F.split(body, r"\r?\n"), lambda line: line.rlike(r"\S"))
    parsed = F.transform(lines, lambda line: _only_value(line, "variant"))
    as_lines = F.when(~F.exists(parsed, lambda rec: rec.isNull()), parsed)
    return F.coalesce(as_array, as_lines)


def spread(landed: DataFrame) -> DataFrame:
    """Spread landed files over the cluster's cores before parsing.

    Parsing and rule checks are CPU-bound and run where a file row sits, and
    moving a body costs far less. A listing may hold all its rows in one row
    group, which one task reads however many partitions there are; so files are
    always dealt out by ``raw_key``, several parts to a core.
    """
    parts = max(PARTS_PER_CORE * landed.sparkSession.sparkContext.defaultParallelism, landed.rdd.getNumPartitions())
    return landed.repartition(parts, "raw_key")


def with_records(files: DataFrame) -> DataFrame:
    """``files`` with ``readable``, ``n_records`` and ``records`` in place of ``body``.

    A record that names a field twice has its last value.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    others = [c for c in files.columns if c != "body"]
    return (files.select(*others, _records_of(F.col("body")).alias("records"))
            .withColumn("readable", F.col("records").isNotNull())
            .withColumn("n_records", F.coalesce(F.size("records"), F.lit(0)).cast("long")))


def parse_bodies(landed: DataFrame) -> DataFrame:
    """One row per landed file: file columns, ``readable``, ``n_records`` and ``records``."""
    return with_records(spread(landed).select(*FILE_COLUMNS, "body"))


def record_structs(records: str = "records", rules: bool = False,
                   extra_rules: R.ExtraRules | None = None) -> Column:
    """Per record of the ``array<variant>`` column ``records``: a struct of
    ``rec`` and its JSON atoms and, with ``rules``, the raw rule results
    ``ok_*``, ``errors`` and ``valid``. The conditions of ``extra_rules`` see
    the normalised record; where one is not true, the record is invalid and has
    an error that bears the rule's name.

    Each stage is a separate ``transform`` so every value is computed once and
    later stages read it as a struct field.
    """
    staged = f"transform({records}, r -> {A.atom_struct('r')})"
    if rules:
        names = ["rec", *A.ATOM_NAMES]
        rules_sql = R.raw_rules("x.")
        keep = ", ".join(f"'{n}', x.{n}" for n in names)
        added = ", ".join(f"'{n}', {sql}" for n, sql in rules_sql.items())
        staged = f"transform({staged}, x -> named_struct({keep}, {added}))"
        names += list(rules_sql)
        keep = ", ".join(f"'{n}', x.{n}" for n in names)
        staged = (f"transform({staged}, x -> named_struct({keep}, "
                  f"'ok_lengths', {R.lengths_rule('x.')}, 'errors', {R.raw_errors('x.')}, "
                  f"'valid', {R.raw_valid('x.')}))")
        if extra_rules:
            names += ["ok_lengths", "errors", "valid"]
            keep = ", ".join(f"'{n}', x.{n}" for n in names)
            staged = f"transform({staged}, x -> named_struct({keep}, 'post', {typed_struct('x.')}))"
            return F.transform(F.expr(staged), lambda x: R.with_extra_rules(x, extra_rules))
    return F.expr(staged)


def explode_records(parsed: DataFrame, keep_files: bool = False, rules: bool = False,
                    extra_rules: R.ExtraRules | None = None) -> DataFrame:
    """One row per record: file columns, ``readable``, ``n_records``, ``pos``,
    the record ``rec`` and its JSON atoms (see :mod:`postlake.functions.atoms`),
    and with ``rules`` the raw rule results, ``errors`` and ``valid``.

    Atoms and rules are evaluated inside the generator, per element of the
    record array. Filters on their results therefore stay above the explode:
    the optimised plan stays small and no JSON read is evaluated twice. The
    outer explode keeps a file without records (unreadable or empty) as one
    row with NULL ``pos``; unless ``keep_files`` such rows are dropped.
    """
    out = parsed.select(*FILE_COLUMNS, "readable", "n_records",
                        F.posexplode_outer(record_structs("records", rules, extra_rules))
                        .alias("pos", "a"))
    if not keep_files:
        out = out.filter(F.col("pos").isNotNull())
    out = out.select(*FILE_COLUMNS, "readable", "n_records", "pos", "a.*")
    if rules:
        out = out.withColumn("valid", F.coalesce(F.col("valid"), F.lit(False)))
    return out


def _metrics_struct(p: str) -> str:
    values = ", ".join(f"'{c}', {A.counter_value(c, p)[1]}" for c in COUNTERS)
    return f"CASE WHEN {V.is_object(A.kind('public_metrics', p))} THEN named_struct({values}) END"


def _typed_fields(absent_defaults: bool, p: str = "") -> dict[str, str]:
    """SQL of the eight fields typed as in the raw schema, from a record's atoms.

    Strings are NULL unless JSON strings, counters NULL unless whole numbers,
    ``public_metrics`` NULL unless an object, ``hashtags`` NULL unless a list
    of strings. With ``absent_defaults`` an absent ``lang`` reads as ``en``
    (and a present one is lower-cased) and an absent ``hashtags`` as ``[]``.
    """
    fields = {n: A.string_field(n, p) for n in ["id", "text", "created_at", "author_id", "username"]}
    lang = A.string_field("lang", p)
    tags = A.tag_list(p)[1]
    if absent_defaults:
        lang = f"CASE WHEN {A.absent('lang', p)} THEN 'en' ELSE lower({lang}) END"
        tags = f"CASE WHEN {A.absent('hashtags', p)} THEN CAST(array() AS ARRAY<STRING>) ELSE {tags} END"
    return {**fields, "lang": lang, "public_metrics": _metrics_struct(p), "hashtags": tags}


def typed_record(absent_defaults: bool) -> list[Column]:
    """The eight typed fields as columns, from top-level atom columns."""
    return [F.expr(sql).alias(name) for name, sql in _typed_fields(absent_defaults).items()]


def typed_struct(p: str) -> str:
    """A normalised record as one struct, from atoms that are fields of a struct."""
    return "named_struct(" + ", ".join(f"'{n}', {sql}" for n, sql in _typed_fields(True, p).items()) + ")"


def scan_raw_json(landed: DataFrame) -> DataFrame:
    """Typed nested records of landed files, with ``raw_key`` and ``pos``.

    Absent and JSON null both read as NULL; extra fields are dropped; a fixed
    schema is applied and nothing is inferred. Unreadable bodies give no rows
    (see :func:`unreadable_files`).
    """
    recs = explode_records(parse_bodies(landed))
    return recs.select("raw_key", "pos", *typed_record(absent_defaults=False))


def unreadable_files(landed: DataFrame) -> DataFrame:
    """Landed files whose body is neither a JSON array nor JSON Lines."""
    return parse_bodies(landed).filter(~F.col("readable")).select(*FILE_COLUMNS)


def read_landed_folder(spark, root: str, bucket: str = "", stream: bool = False,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Landed files straight from a folder of raw JSON objects, one row per file.

    Each file is read whole (``wholetext``), so a JSON array spread over many
    lines stays one body; ``raw_key`` is the file's path below ``root``,
    ``landed_at`` its modification time. With ``stream`` the folder is read as
    a file stream: new files are picked up as they land, oldest first.
    """
    import re

    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if stream and files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    df = reader.load(root)
    base = re.sub(r"^file:/*", "/", root.rstrip("/")) if root.startswith("file:") else root.rstrip("/")
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:/*", "/")
    key = F.regexp_extract(path, "^" + re.escape(base) + "/(.*)$", 1)
    return df.select(key.alias("raw_key"), F.lit(bucket).alias("bucket"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.col("value").alias("body"))
