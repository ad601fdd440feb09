"""Prepares a corpus for training: each stage takes the documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import credentials, decontamination, packing, similar, toxicity
from feedlens.llm.queries import toxicity_network
from feedlens.llm.workspace import Workspace


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text are in ``dropped`` (``doc_id``, ``text_hash``)."""
    gone = dropped.select("doc_id", "text_hash").distinct().alias("gone")
    same = docs["doc_id"].eqNullSafe(F.col("gone.doc_id")) & (F.xxhash64(docs["text"]) == F.col("gone.text_hash"))
    return docs.join(gone, same, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose worst window is toxic (0.3 or more); null and empty texts stay."""
    network = toxicity_network(spark, data_dir)
    names = ["text" if c.lower() == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]  # none is named like the score
    return toxicity.score_toxicity(docs.toDF(*names), network).where("toxicity < 0.3").drop("toxicity").toDF(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates: the one with the smallest id, rows without an id last.

    Rows are told apart by a number saved with them, so repeated rows and rows that share an id are one class's rows
    like any others. Texts without words are like nothing and stay.
    """
    space = Workspace(spark, "distinct")
    rows = space.save(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    classes = similar.similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ranked = rows.select("row", "doc.doc_id").join(
        classes.select(F.col("doc_id").alias("row"), "class_id", "text_hash"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "row"))
    kept = ranked.groupBy("class_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item; null and empty texts stay."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontamination.find_contamination(docs, benchmark).where("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return credentials.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_similar),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``; the packed pieces."""
    space = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, data_dir), name)
    return docs
