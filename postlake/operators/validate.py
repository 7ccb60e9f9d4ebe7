"""Record validation for landed files (raw rules) and hand-offs (flat rules).

Each landed file is one batch. Validation is a projection over exploded
records, so it runs where the file was read; only duplicate detection groups
records, and a group never exceeds one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import atoms as A
from postlake.functions import rules as R
from postlake.functions import variant as V
from postlake.schema import COUNTERS, FLAT_COLUMNS
from postlake.sources import landed as L

FLAT_CHECKS = ("flat_schema", "batch_id", "batch_datetime")


def checked_records(landed: DataFrame, keep_files: bool = False,
                    extra_rules: R.ExtraRules | None = None) -> DataFrame:
    """Records with their JSON atoms, rule results ``ok_*``, ``errors`` (array
    of failures in report order) and ``valid``.

    ``extra_rules`` are the caller's own conditions by name, each a function of
    the normalised record: ``{"few tags": lambda post: F.size(post["hashtags"]) <= 5}``.
    """
    return L.explode_records(L.parse_bodies(landed), keep_files=keep_files, rules=True, extra_rules=extra_rules)


def records_of_checks(checks: DataFrame) -> DataFrame:
    """Explode the checked record array of :func:`postlake.operators.quality.file_checks`
    into one row per record (same columns as :func:`checked_records`)."""
    out = checks.select(*L.FILE_COLUMNS, "readable", F.posexplode("recs").alias("pos", "a"))
    return out.select(*L.FILE_COLUMNS, "readable", "pos", "a.*")


def raw_check(landed: DataFrame, rule: str) -> DataFrame:
    """``raw_key, pos, ok`` for one raw rule over every record of readable files."""
    if rule not in R.RAW_RULES:
        raise ValueError(f"unknown raw rule {rule!r}; one of {R.RAW_RULES}")
    return checked_records(landed).select("raw_key", "pos", F.col(f"ok_{rule}").alias("ok"))


def normalized(checked: DataFrame) -> DataFrame:
    """Records with the eight typed fields, defaults filled and ``lang`` lower-cased."""
    return checked.select("raw_key", "bucket", "landed_at", "pos", "valid",
                          *L.typed_record(absent_defaults=True))


def validate_raw(landed: DataFrame, extra_rules: R.ExtraRules | None = None) -> DataFrame:
    """Valid records of every landed file, normalised; repeated records all stay."""
    return (normalized(checked_records(landed, extra_rules=extra_rules)).filter("valid")
            .drop("valid", "bucket", "landed_at"))


def record_id_text() -> F.Column:
    """A record's ID as text for reports: the string, a JSON number as written,
    ``unknown`` when absent or null."""
    k = F.col("k_id")
    return F.when(k.isin(V.ABSENT, V.NULL), F.lit("unknown")).otherwise(F.col("s_id"))


def error_rows(checked: DataFrame) -> DataFrame:
    """One row per failing field of each invalid record, with ``ord`` for report order."""
    return (checked.filter(~F.col("valid") & F.col("pos").isNotNull())
            .select("raw_key", "pos", record_id_text().alias("tweet_id"),
                    F.explode("errors").alias("e"))
            .select("raw_key", "pos", "tweet_id", "e.ord", "e.field", "e.sub_field",
                    "e.error_message", "e.raw_value"))


def validation_errors(landed: DataFrame, extra_rules: R.ExtraRules | None = None) -> DataFrame:
    return error_rows(checked_records(landed, extra_rules=extra_rules)).drop("ord")


def duplicate_rows(valid: DataFrame) -> DataFrame:
    """Valid records whose ID already occurred at a smaller position in the same
    file, with ``first_pos``. The window is bounded by one file's records."""
    first = F.min("pos").over(Window.partitionBy("raw_key", "id"))
    return (valid.select("raw_key", "pos", "id", first.alias("first_pos"))
            .filter(F.col("pos") > F.col("first_pos"))
            .select("raw_key", "pos", F.col("id").alias("tweet_id"), "first_pos",
                    F.concat(F.lit("Duplicate tweet ID: "), F.col("id")).alias("message")))


def duplicate_warnings(landed: DataFrame) -> DataFrame:
    return duplicate_rows(validate_raw(landed))


# ----------------------------------------------------------------- flat stage

def _flat_structs(records: str = "records") -> F.Column:
    """Per record: the flat values built from its JSON atoms (without the batch
    stamp) and ``ok_flat_schema``, computed inside the generator."""
    staged = f"transform({records}, r -> {A.atom_struct('r')})"
    p = "x."
    values = {
        "tweet_id": A.string_field("id", p),
        "username": A.string_field("username", p),
        "user_id": A.string_field("author_id", p),
        "text": A.string_field("text", p),
        **{c: A.counter_value(c, p)[1] for c in COUNTERS},
        "hashtags": f"CASE WHEN {A.absent('hashtags', p)} THEN '' "
                    f"ELSE array_join({A.tag_list(p)[1]}, ',') END",
        "lang": f"CASE WHEN {A.absent('lang', p)} THEN 'en' ELSE {A.string_field('lang', p)} END",
        "created_at": A.string_field("created_at", p),
        "ok_flat_schema": R.flat_schema_rule(p),
    }
    body = ", ".join(f"'{n}', {sql}" for n, sql in values.items())
    return F.expr(f"transform({staged}, x -> named_struct({body}))")


def handoff_checks(handoffs: DataFrame, landed: DataFrame, keep: tuple[str, ...] = (),
                   extra_rules: R.ExtraRules | None = None) -> DataFrame:
    """One row per distinct hand-off message with the flat rows of its file
    (``rows``: array of flat values and ``ok_flat_schema``), the batch-stamp
    rule results and the counts of the non-empty gate, computed in the row.

    A hand-off whose file is missing or unreadable has no rows. Messages meet
    the bodies as text, which are parsed after that: only files that a message
    names are parsed. ``keep`` names further columns of the messages to carry
    along; ``extra_rules`` are conditions on the flat row, which a row must
    meet to pass as ``ok_flat_schema``.
    """
    msgs = handoffs.distinct().select("batch_id", "batch_datetime", "raw_key", *keep)
    files = L.spread(landed).select("raw_key", "body")
    joined = L.with_records(msgs.join(files, "raw_key", "left")).withColumn("flat", _flat_structs("records"))
    if extra_rules:
        joined = joined.withColumn("flat", F.transform("flat", lambda x: x.withField(
            "ok_flat_schema", x["ok_flat_schema"] & R.passes(x, extra_rules))))
    batch_ok = f"({R.batch_id_rule('batch_id')} AND {R.batch_datetime_rule('batch_datetime')})"
    bound = F.expr(f"""transform(array(flat), fa -> named_struct(
        'rows', fa, 'total_rows', CAST(coalesce(size(fa), 0) AS BIGINT),
        'valid_rows', CAST(CASE WHEN {batch_ok} THEN coalesce(size(filter(fa, x -> x.ok_flat_schema)), 0)
                                ELSE 0 END AS BIGINT)))""")
    out = joined.select(
        "batch_id", "batch_datetime", "raw_key", *keep,
        F.coalesce("readable", F.lit(False)).alias("readable"),
        F.expr(R.batch_id_rule("batch_id")).alias("ok_batch_id"),
        F.expr(R.batch_datetime_rule("batch_datetime")).alias("ok_batch_datetime"),
        F.explode(bound).alias("c"))
    return out.select("batch_id", "batch_datetime", "raw_key", *keep, "readable", "ok_batch_id",
                      "ok_batch_datetime", "c.*")


def flat_rows_of(checks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of :func:`handoff_checks`: the 13 flat columns, the
    three flat rule results, ``valid`` and the columns that ``keep`` names."""
    exploded = checks.select("batch_id", "batch_datetime", "raw_key", *keep, "ok_batch_id",
                             "ok_batch_datetime", F.posexplode("rows").alias("pos", "f"))
    out = exploded.select("raw_key", "pos", *keep,
                          *[F.col(f"f.{c}").alias(c) for c in FLAT_COLUMNS[:11]],
                          "batch_id", "batch_datetime",
                          F.coalesce(F.col("f.ok_flat_schema"), F.lit(False)).alias("ok_flat_schema"),
                          "ok_batch_id", "ok_batch_datetime")
    valid = F.col("ok_flat_schema") & F.col("ok_batch_id") & F.col("ok_batch_datetime")
    return out.withColumn("valid", valid)


def flat_checked(handoffs: DataFrame, landed: DataFrame, extra_rules: R.ExtraRules | None = None) -> DataFrame:
    """Flat rows of every record of the file named by each distinct hand-off,
    stamped with the hand-off's batch, with the three flat rule results and ``valid``."""
    return flat_rows_of(handoff_checks(handoffs, landed, extra_rules=extra_rules))


def flat_check(handoffs: DataFrame, landed: DataFrame, rule: str) -> DataFrame:
    """``batch_id, raw_key, pos, ok`` for one flat rule over every hand-off record."""
    if rule not in FLAT_CHECKS:
        raise ValueError(f"unknown flat rule {rule!r}; one of {FLAT_CHECKS}")
    return (flat_checked(handoffs, landed)
            .select("batch_id", "raw_key", "pos", F.col(f"ok_{rule}").alias("ok")))


def validate_flat(handoffs: DataFrame, landed: DataFrame, extra_rules: R.ExtraRules | None = None) -> DataFrame:
    return flat_checked(handoffs, landed, extra_rules).filter("valid").select("raw_key", "pos", *FLAT_COLUMNS)


def zero_engagement_warnings(valid_flat: DataFrame) -> DataFrame:
    # Counter by counter, as the sum of large counters would overflow.
    return (valid_flat.filter(" AND ".join(f"{c} = 0" for c in COUNTERS))
            .select("batch_id", "raw_key", "pos", "tweet_id",
                    F.concat(F.lit("Tweet "), F.col("tweet_id"), F.lit(" has zero engagement"))
                    .alias("message")))


def quote_reply_warnings(valid_flat: DataFrame) -> DataFrame:
    return (valid_flat.filter(F.col("quote_count") > F.col("reply_count"))
            .select("batch_id", "raw_key", "pos", "tweet_id", "quote_count", "reply_count",
                    F.concat(F.lit("Tweet "), F.col("tweet_id"),
                             F.lit(": quote_count > reply_count (unusual)")).alias("message")))
