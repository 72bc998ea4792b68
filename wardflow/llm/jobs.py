"""Jobs that run the corpus operators on a directory of tables with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.decontamination import with_benchmark_matches
from wardflow.llm.hamming import find_nearest_codes, binarize_vector
from wardflow.llm.lines import remove_similar_lines
from wardflow.llm.mixing import Mixture, mix_sources, assign_cyclic_weights
from wardflow.llm.near_duplicates import find_near_duplicate_groups
from wardflow.llm.quality import QualityModel, fit_quality_model, with_quality_scores
from wardflow.llm.substrings import remove_repeated_passages
from wardflow.llm.surrogates import replace_personal_data
from wardflow.llm.token_counts import with_token_counts

TOKENIZER_NAME = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
EMBEDDING_DIMENSIONS = 64
QUERY_SAMPLE_INTERVAL = 20

# Hold out a third of the documents from training to evaluate the classifier.
_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 <=> 1"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def train_production_quality_model(
    spark: SparkSession, docs: DataFrame, source: str
) -> QualityModel:
    """Train the quality classifier on ``docs`` using the labels in ``source``, excluding the holdout set."""
    return fit_quality_model(
        docs,
        read_corpus_table(spark, source, "labels").where(f"NOT ({_HOLDOUT_PREDICATE})"),
    )


def plan_production_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget_share=1.5, max_epochs=2
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words removed per document by passage deduplication and a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, source, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def surrogate_texts(
    spark: SparkSession, source: str, key: bytes | None = None
) -> DataFrame:
    """Return each document's text with PII replaced by surrogate values."""
    return replace_personal_data(
        read_corpus_table(spark, source, "documents").select("doc_id", "text"), key
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained as the group's representative."""
    return find_near_duplicate_groups(read_corpus_table(spark, source, "documents"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text without the lines that are near-duplicates of an earlier line in the corpus."""
    return remove_similar_lines(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance between sign-binarized vectors."""
    code = binarize_vector(F.col("embedding"), EMBEDDING_DIMENSIONS)
    codes_df = read_corpus_table(spark, source, "embeddings").select(
        F.col("vec_id").alias("id"), code.alias("code")
    )
    return find_nearest_codes(
        codes_df.where(F.col("id") % QUERY_SAMPLE_INTERVAL == 0), codes_df, k=10
    )


def document_token_counts(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    If ``tokenizer_file`` is not set, load the tokenizer from the directory in the ``TOKENIZER_DIR`` env variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return with_token_counts(
        read_corpus_table(spark, source, "documents"), tokenizer_file
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label, and a holdout flag."""
    docs = read_corpus_table(spark, source, "documents")
    scored_df = with_quality_scores(
        docs, train_production_quality_model(spark, docs, source)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words per document that match benchmark items and a hash of the matched item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids_sql = "array_sort(array_distinct(CAST(matches.item_id AS array<string>)))"
    return with_benchmark_matches(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        f"bigint(size({item_ids_sql})) AS n_items",
        f"sha2(array_join({item_ids_sql}, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words the production mixture uses per document, with its source's size and target."""
    return plan_production_mixture(
        read_corpus_table(spark, source, "documents")
    ).usage()
