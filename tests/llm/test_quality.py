import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import sort_rows, documents, edge_case_rows, generate_words
from wardflow.llm.jobs import quality_scores
from wardflow.llm.network import calibrate_temperature, fit_network
from wardflow.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    learn_word_vectors,
    with_quality_scores,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def sample_scores(spark, sample):
    return (
        quality_scores(spark, sample)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifies_held_out_documents_accurately(sample, sample_scores):
    assert (sample_scores.held_out == sample_scores.doc_id.map(is_held_out)).all()
    assert (sample_scores.predicted == (sample_scores.score >= 0.5)).all()
    holdout = sample_scores[sample_scores.held_out].merge(
        pd.read_parquet(f"{sample}/labels.parquet")
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.02


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, sample, sample_scores, tmp_path
):
    labels = pd.read_parquet(f"{sample}/labels.parquet")
    labels["quality"] ^= labels.doc_id.map(is_held_out).astype(int)
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{sample}/documents.parquet")
    docs.assign(lang="xx", source="y").to_parquet(tmp_path / "documents.parquet")
    recomputed_scores = (
        quality_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(recomputed_scores, sample_scores)


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(7)
    # The low-quality documents are deliberately corrupted for this test.
    rows = [
        (i, ("!! " if i % 2 == 0 else " ").join(generate_words(rng, 80)))
        for i in range(120)
    ]
    labels = [(i, i % 2) for i in range(80)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (81, None),
        (83, 7),
        (5555, 1),
    ]
    docs = documents(spark, rows + edge_case_rows())
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=60
    )
    scored_rows = (
        with_quality_scores(docs, model).select("doc_id", "text", "score").collect()
    )
    assert sort_rows(row[:2] for row in scored_rows) == sort_rows(
        rows + edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1

    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert {
        row.doc_id for row in filtered_df.where("doc_id BETWEEN 0 AND 119").collect()
    } == set(range(1, 120, 2))


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "a b"), (2, "c"), (3, None)])
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row.score for row in with_quality_scores(docs, model).collect()
    ] == pytest.approx([score] * 3)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        with_quality_scores(
            docs,
            fit_quality_model(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)),
        ).collect()
        == []
    )


def test_word_vectors_depend_on_context_not_partitioning(spark):
    docs = documents(spark, [(1, "the cat sat"), (2, "the dog sat"), (3, "alone")])
    vectors = learn_word_vectors(docs.coalesce(1))
    assert np.array_equal(vectors, learn_word_vectors(docs.repartition(3)))
    # "cat" and "dog" share a vector, as do "the" and "sat". A word with no context has no vector.
    assert np.unique(vectors[vectors.any(axis=1)], axis=0, return_counts=True)[
        1
    ].tolist() == [2, 2]


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(8).normal(size=(1500, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_network(features[:1000], labels[:1000])
    assert (
        (network.probabilities(features[1000:]) >= 0.5) == labels[1000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(9)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert calibrate_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
