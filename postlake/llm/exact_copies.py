"""Exact copies among texts, found by refining groups step by step.

1. One pass notes every text's length and a hash of its beginning. Texts that
   share neither with another one have no copy.
2. The groups that are left go to all executors as a bitmap of fixed size. A
   second pass hashes whole texts, but only those whose group is marked.
3. Texts of equal length and SHA-256 are copies.

Texts stay where they are read; exchanges carry lengths, hashes and IDs. When
there are so many groups that the bitmap fills up, more texts than needed are
hashed, and the result is the same.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.session import materialize

BEGINNING = 256
"""Characters that the first hash reads."""
MARKS = 1 << 27
"""Bits of the bitmap, 16 MB."""
LARGEST = 1000
"""Groups that are joined by broadcast. Any other group has a thousandth of all rows at most."""


def fold_case(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _bitmap(marks: DataFrame) -> DataFrame:
    """One row per 32,768 marks: ``bucket`` and ``bits``."""
    return (marks.select(F.bitmap_bucket_number("mark").alias("bucket"), F.bitmap_bit_position("mark").alias("at"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")))


def _is_set(bits: Column, at: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      columns: tuple[str, ...] = ()) -> DataFrame:
    """Group equal texts and choose the one of each group that stays.

    Texts are equal if they are the same after :func:`fold_case`; a null text
    counts as empty. Returns one row per row of ``docs``: the ID, ``keep_id``
    (the largest ID of the group), ``group_size``, ``kept`` and the given
    ``columns`` as they are. One row of each group is kept, also when its ID is
    repeated; null IDs come last, and ``keep_id`` is null if a group has no
    other. Other columns are ignored; an empty table gives no rows.
    """
    text = fold_case(F.col(text_column))
    group = F.xxhash64(F.octet_length(F.coalesce(F.col(text_column).cast("string"), F.lit(""))),
                       fold_case(F.substring(F.col(text_column).cast("string"), 1, BEGINNING)))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column), *(F.col(c).alias(f"own_{c}") for c in columns))
    shared = docs.select(group.alias("group")).groupBy("group").count().where("count > 1")
    mark = F.pmod(F.col("group"), F.lit(MARKS)) + 1
    bitmap = materialize(_bitmap(shared.select(mark.alias("mark"))), "shared-beginnings")

    marked = (docs.withColumn("group", group).withColumn("bucket", F.bitmap_bucket_number(mark))
              .join(F.broadcast(bitmap), "bucket", "left"))
    rows = materialize(marked.select(
        "id", *(f"own_{c}" for c in columns), F.monotonically_increasing_id().alias("row"),
        F.when(_is_set(F.col("bits"), F.bitmap_bit_position(mark)), F.sha2(text, 256)).alias("digest")), "text-digests")

    copies = materialize(rows.where("digest IS NOT NULL").groupBy("digest")
                         .agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("first"))
                         .where("group_size > 1"), "copies")
    largest = copies.orderBy(F.desc("group_size"), "digest").limit(LARGEST)
    found = rows.join(F.broadcast(largest), "digest", "left")
    settled = F.col("group_size").isNotNull() | F.col("digest").isNull()
    others = found.where(~settled).drop("group_size", "first").join(copies, "digest", "left")
    found = found.where(settled).unionByName(others)
    alone = F.col("group_size").isNull()
    return found.select(
        F.col("id").alias(id_column), F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"), *(F.col(f"own_{c}").alias(c) for c in columns))
