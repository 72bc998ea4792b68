"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns. See each stage's operator for
how it handles null, empty and long texts, duplicate rows and empty tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.decontamination import drop_contaminated
from wardflow.llm.jobs import (
    plan_production_mixture,
    train_production_quality_model,
    read_corpus_table,
)
from wardflow.llm.lines import remove_similar_lines
from wardflow.llm.near_duplicates import drop_near_duplicates
from wardflow.llm.quality import filter_by_quality
from wardflow.sources.scratch import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled subset and keep the documents it predicts to be high quality."""
    return filter_by_quality(docs, train_production_quality_model(spark, docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that lose every line, and recompute ``n_chars``."""
    deduped_df = remove_similar_lines(
        docs.select(F.struct("*").dropFields("text").alias("rest"), "doc_id", "text")
    )
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_lines").select(
        "rest.*", "text"
    )
    return filtered_df.withColumn("n_chars", F.length("text")).to(
        docs.schema.toNullable()
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training blocks by shard, with one row per (block, document) pair holding its text segment."""
    return plan_production_mixture(docs).texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output`` and reading it back for the next stage."""
    output_dir = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
