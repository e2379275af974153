"""Turns raw documents into token ids for training, in stages that a later run can go on from.

Low-quality documents go first, then all but one of each group of
near-duplicates, then those that hold benchmark text; the rest are encoded.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm import contamination, near_duplicates, pieces, quality
from pulsekit.llm.frames import stored
from pulsekit.llm.lattice import read_vocabulary
from pulsekit.llm.queries import KEPT_QUALITY
from pulsekit.sources.storage import job_dir
from pulsekit.sources.tables import table_path


def packed(docs: DataFrame) -> DataFrame:
    """``text`` and the other columns as one, so that no operator can replace a column of the same name."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("other columns"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents behind :func:`packed` rows."""
    return rows.select(*(F.col("text") if c == "text" else F.col("other columns")[c].alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network, taught by the ``labels`` table, doesn't reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", F.col("quality").alias("good"))
    scored = quality.score_quality(packed(docs), quality.learn_quality(docs, labels))
    return unpacked(scored.where(F.col("score") >= KEPT_QUALITY), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates; documents without an id stay.

    Every row has a key of its own, so different texts under one id all stay.
    """
    rows = stored(docs.where("doc_id is not null").withColumn("row key", F.monotonically_increasing_id()), "numbered_documents")
    classes = near_duplicates.join_documents(rows.select(F.col("row key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row key"), "class_id")
    first = classes.join(rows.select("row key", "doc_id"), "row key").groupBy("class_id").agg(F.min(F.struct("doc_id", "row key")).alias("first"))
    return rows.join(first.select(F.col("first")["row key"].alias("row key")), "row key", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark windows cover less than one word in 20."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return unpacked(contamination.find_benchmark_text(packed(docs), benchmark).where(~contamination.is_contaminated()), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents with their token ids instead of the text."""
    return pieces.encode_documents(docs, read_vocabulary(), [c for c in docs.columns if c != "text"])


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_text", drop_benchmark_text),
    ("pieces", encode),
]


def finished(spark: SparkSession, log: str, tables_dir: str) -> dict[str, str]:
    """The folders of the stages that earlier runs over these tables have finished."""
    try:
        rows = spark.read.schema("stage string, tables string, folder string").parquet(log).where(F.col("tables") == tables_dir)
        return {r.stage: r.folder for r in rows.collect()}
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder before the next one starts.

    With ``pulsekit.work.dir`` set, stages that an earlier run over the same
    tables has finished are read instead of done again. Take a new folder when
    the tables or the code have changed.
    """
    folder = job_dir(spark, "corpus_pipeline")
    done = finished(spark, f"{folder}/log", tables_dir)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        if name not in done:
            done[name] = f"{folder}/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, tables_dir).write.parquet(done[name])
            spark.createDataFrame([(name, tables_dir, done[name])], "stage string, tables string, folder string").write.mode("append").parquet(f"{folder}/log")
        docs = spark.read.parquet(done[name])
    return docs
