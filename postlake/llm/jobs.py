"""One function per job: ``(spark, tables_dir) -> DataFrame``, over the whole table it names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import (bpe, centroids, domain_mix, exact_copies, html_text, jaccard_join, katz, language_id, licences, quality,
                          token_files, vector_links)
from postlake.session import run_folder

DOMAIN_SHARES = {"good": 0.94, "poor": 0.05, "toxic": 0.01}
"""Shares of tokens that a training mix aims for."""


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(modulus: int):
    """Whether a document is in the fold that is kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == 2, F.lit(False))


def domain_examples(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """IDs of labelled documents with their domain: toxic, else good or poor by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select(F.col("doc_id").alias("id"), domain.alias("domain")).join(docs.select(F.col("doc_id").alias("id")), "id", "left_semi")


def example_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both."""
    return bpe.encoding_digests(read(spark, tables_dir, "documents"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as one token stream and read each document's part back."""
    path = run_folder(spark, "token-files") + "/tokens"
    token_files.write_token_files(read(spark, tables_dir, "documents"), path)
    return token_files.read_token_files(spark, path, ids=False)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, tables_dir, "pages"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by a 90 % overlap of their three-word runs."""
    return jaccard_join.ngram_jaccard_join(read(spark, tables_dir, "documents"))


def vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of equal label linked by a cosine of 0.93 or more."""
    return vector_links.link_vectors(read(spark, tables_dir, "embeddings"))


def domain_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that quality domains meet their shares of tokens."""
    docs = read(spark, tables_dir, "documents")
    return domain_mix.mix_domains(docs, domain_examples(read(spark, tables_dir, "labels"), docs), DOMAIN_SHARES, whole="good", texts=example_texts(docs))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those that name theirs."""
    docs = read(spark, tables_dir, "documents").withColumn("held_out", _fold(4))
    ids = F.struct("doc_id", "held_out").alias("row")
    found = language_id.identify_language(docs.select(ids, "text"), docs.where("NOT held_out"), "row")
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return licences.scan_licences(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality.quality_rules(read(spark, tables_dir, "documents")).drop("perplexity")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from six sevenths of them."""
    return katz.score_texts(read(spark, tables_dir, "documents").withColumn("held_out", _fold(7)))


def text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents, the one that stays, and a digest of every text."""
    docs = read(spark, tables_dir, "documents").withColumn("text_sha256", F.sha2(exact_copies.fold_case(F.col("text")), 256))
    return exact_copies.find_exact_copies(docs, columns=("text_sha256",))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of vectors, with a digest of each one's centroid."""
    found = centroids.cluster_vectors(read(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
