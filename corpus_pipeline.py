"""Turns raw documents into a training corpus of token IDs, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before it kept. Its result is written as Parquet and read again, so a lost
executor never repeats an earlier stage. Rows are taken whole or told apart by a
hash of all their columns, so null and repeated IDs are safe; equal rows share
their fate. An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.bpe import encode_ids
from postlake.llm.domain_mix import mix_domains
from postlake.llm.jaccard_join import ngram_jaccard_join
from postlake.llm.jobs import domain_examples, example_texts, read
from postlake.llm.language_id import UNKNOWN, identify_language
from postlake.llm.quality import quality_rules
from postlake.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
BATCH_ROWS = 1000
LEAST_LANGUAGE_SCORE = 0.25
TOKEN_SHARES = {"clean": 0.99, "toxic": 0.01}


def _in_small_batches(docs: DataFrame) -> DataFrame:
    """Let a Python worker get few whole documents at a time, which bounds its memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return docs


def _keyed(docs: DataFrame) -> DataFrame:
    return _in_small_batches(docs).select(*COLUMNS, F.xxhash64(*COLUMNS).alias("row"))


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that a decision comes back with the row and needs no join."""
    return _in_small_batches(docs).select(F.struct(*COLUMNS).alias("own"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("row").distinct(), "row", "left_anti").select(*COLUMNS)


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs = _keyed(docs)
    return _without(docs, quality_rules(docs, "row").where("NOT kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in none of the corpus's languages; name the language where it is missing."""
    found = identify_language(_whole(docs), docs, "own")
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.select("own.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % of their five-word runs, keep the one with the smallest ID."""
    docs = _keyed(docs)
    found = ngram_jaccard_join(docs, "row", size=5, percent=80).select("row", "component_id")
    first = (found.distinct().join(docs.select("row", "doc_id").distinct(), "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")).select("first.row"))
    return docs.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def mix_to_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out toxic documents to their share of tokens at most; those more likely clean are used once."""
    examples = domain_examples(read(spark, sf_dir, "labels"), docs)
    examples = examples.withColumn("domain", F.when(F.col("domain") == "toxic", "toxic").when(F.col("domain").isNotNull(), "clean"))
    rates = mix_domains(_whole(docs), examples, TOKEN_SHARES, "own", whole="clean", thin=True, texts=example_texts(docs))
    return rates.where("copies > 0").select("own.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; returns ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``ids``."""
    found = encode_ids(docs.withColumn("own", F.struct("doc_id", "lang", "source")), "own")
    return found.select("own.*", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_prose),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("mixing to target weights", mix_to_shares),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
