"""Licences told by their digests: a text that says what a known licence says has its digest.

Texts are brought to one form first, as licence guides ask: lower case, no
punctuation, no copyright lines, one spelling of equivalent words. The digest
of what is left, and of each line of it, is joined with those of known
licences and notices. Passages are looked for in the whole text instead, as
their lines break anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.licence_texts import LICENCES, NOTICES, PASSAGES, TERMS_END

SPELLINGS = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
             "organisation": "organization", "copyright holder": "copyright owner", "per cent": "percent", "favour": "favor",
             "acknowledgement": "acknowledgment", "modelling": "modeling", "whilst": "while", "wilful": "willful", "http ": "https "}
"""Words that mean the same in a licence, without punctuation."""
COPYRIGHT_LINE = r"(?m)^\W*(?:(?:copyright|\(c\)|©|all rights reserved)(?!\s+(?:owner|holder|notice|law|license))|51 franklin st|59 temple place|675 mass ave)[^\n]*$"
"""Also the publisher's address, which changed while the licence did not."""


def canonical_lines(text: Column) -> Column:
    """The lines of a text in the form that is compared, without empty ones."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for word, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(word), F.lit(usual))
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: x != "")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """The library's licences and notices: ``license``, ``text``, ``whole`` (false for notices) and ``passage`` (true for those found inside lines)."""
    rows = [(k, v, True, False) for k, v in LICENCES.items()] + [(k, v, False, False) for v, k in NOTICES.items()]
    rows += [(k, v[: v.index(TERMS_END) + n], True, False) for k, v in LICENCES.items() if TERMS_END in v for n in (0, len(TERMS_END))]
    rows += [(k, v, False, True) for v, k in PASSAGES.items()]
    return spark.createDataFrame(rows, "license string, text string, whole boolean, passage boolean")


def scan_licences(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find documents that are a known licence, and known notices on their lines.

    ``known`` is a table like that of ``known_licences``, small enough for
    every executor. Returns one row per row of ``docs``: the ID, ``license``
    (of the whole text, or null; the first by name if several say the same)
    and ``notices`` (licences named by lines or passages, sorted, each once). Null texts,
    and texts with nothing left to compare, match nothing. Other columns are
    ignored; an empty table gives no rows.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    known = (known.select(F.array_join(canonical_lines(F.col("text")), " ").alias("said"), "license", "whole", "passage")
             .where("said <> ''").withColumn("digest", digest(F.col("said"))))
    passages = known.where("passage").agg(F.collect_list(F.struct(F.concat(F.lit(" "), "said", F.lit(" ")).alias("said"), "digest")).alias("passages"))
    known = known.groupBy("digest", "whole").agg(F.min("license").alias("license"))
    lines = canonical_lines(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    texts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), lines.alias("lines"))
             .withColumn("said", F.concat(F.lit(" "), F.array_join("lines", " "), F.lit(" "))).join(F.broadcast(passages))
             .withColumn("named", F.transform(F.filter("passages", lambda x: F.contains(F.col("said"), x["said"])), lambda x: x["digest"]))
             .select("row", "id", F.explode(F.array_append(
                 F.transform(F.array_union(F.transform("lines", digest), "named"), lambda x: F.struct(x.alias("digest"), F.lit(False).alias("whole"))),
                 F.struct(digest(F.trim("said")).alias("digest"), F.lit(True).alias("whole")))).alias("part"))
             .select("row", "id", "part.*"))
    found = texts.join(F.broadcast(known), ["digest", "whole"], "left")
    return (found.groupBy("row", "id").agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
                                           F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"))
            .select(F.col("id").alias(id_column), "license", "notices"))
