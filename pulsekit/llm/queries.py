"""The operators of this package applied to the stored tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm import contamination, licenses, likelihood, near_duplicates, pieces, quality, repetition, token_counts, urls, vectors, warc
from pulsekit.llm.lattice import read_vocabulary
from pulsekit.sources.storage import run_dir
from pulsekit.sources.tables import table_path

#: Documents with a lower quality score are rejected.
KEPT_QUALITY = 0.3
URL_RULES = (
    urls.Rule("allow", "org/"),
    urls.Rule("block", "example.org/es/"),
    urls.Rule("block", "example.org/en/1"),
    urls.Rule("allow", "com/fr/"),
    urls.Rule("block", "com/de/"),
)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold() -> Column:
    """One of five folds, by the document's id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(-1))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document, under a model that never saw fold 1."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", (_fold() == 1).alias("held_out"), "text")
    return likelihood.score_documents(documents, ~F.col("held_out"), read_vocabulary())


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and items it shares with the benchmark."""
    found = contamination.find_benchmark_text(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        contamination.hit_words().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
        "matches",
        "passages",
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(_read(spark, tables_dir, "documents"), read_vocabulary(), ["doc_id"])


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, decoded again as a proof."""
    return pieces.encode_documents(_read(spark, tables_dir, "documents"), read_vocabulary(), ["doc_id"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, from a network that never saw the labels of fold 0."""
    labels = _read(spark, tables_dir, "labels").where(_fold() != 0).select("doc_id", F.col("quality").alias("good"))
    documents = _read(spark, tables_dir, "documents")
    scored = quality.score_quality(documents, quality.learn_quality(documents, labels), ["doc_id"])
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= KEPT_QUALITY).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address judged by ``URL_RULES`` or, where none fits, by its words."""
    return urls.judge_pages(_read(spark, tables_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.find_notices(_read(spark, tables_dir, "documents"), keep=["doc_id"])


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record describes it, read back from the archives just written."""
    index = warc.write_archives(_read(spark, tables_dir, "pages"), run_dir(spark, "page_archives"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its near-duplicates of the same label."""
    return vectors.link_vectors(_read(spark, tables_dir, "embeddings"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return near_duplicates.join_documents(_read(spark, tables_dir, "documents"))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words it repeats, and whether the quality rules keep it."""
    found = repetition.find_repeats(_read(spark, tables_dir, "documents"), ["doc_id"])
    return found.withColumn("base_failed", repetition.base_failed()).withColumn("kept", repetition.is_kept()).drop("repeats")
