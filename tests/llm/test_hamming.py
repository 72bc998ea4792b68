import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows, documents
from wardflow.llm import hamming
from wardflow.llm.hamming import find_nearest_codes, search_codes, binarize_vector
from wardflow.llm.jobs import nearest_embeddings

CODES_SCHEMA = "id bigint, code array<int>"


def brute_force_knn(queries, corpus, k):
    for query_id, code in queries:
        candidates = {
            (other_id, tuple(other))
            for other_id, other in corpus
            if len(other) == len(code)
        }
        distances = [
            (sum((a ^ b).bit_count() for a, b in zip(code, other, strict=True)), i)
            for i, other in candidates
        ]
        for rank, (distance, other_id) in enumerate(sorted(distances)[:k], start=1):
            yield query_id, rank, other_id, distance


@pytest.mark.parametrize("sizes", [{}, {"rows_per_shard": 70, "queries_per_block": 20}])
def test_knn_matches_brute_force_with_ties_and_skew(spark, sizes):
    rng = random.Random(11)
    centroids = [[rng.getrandbits(16) for _ in range(3)] for _ in range(5)]
    corpus = [
        (i, [value ^ 1 << rng.randrange(16) for value in rng.choice(centroids)])
        for i in range(200)
    ]
    corpus += [(i, centroids[0]) for i in range(200, 350)] + [
        (-1, [65535, 0, 65535]),
        (400, [1]),
        (401, [3]),
        corpus[0],
    ]
    queries = [*corpus[:350:9], (-1, [65535, 0, 65535]), (400, [1]), (500, [1, 2])]
    invalid_rows = [
        (None, centroids[1]),
        (600, None),
        (601, []),
        (602, [1, None, 3]),
        (603, [1, 2, 70_000]),
    ]
    input_dfs = (
        documents(spark, rows + invalid_rows, CODES_SCHEMA)
        for rows in (queries + queries[:2], corpus)
    )
    assert sort_rows(find_nearest_codes(*input_dfs, k=7, **sizes)) == sort_rows(
        brute_force_knn(queries, corpus, 7)
    )


def test_finds_close_neighbours_without_full_scan(monkeypatch):
    codes = np.random.default_rng(12).integers(0, 1 << 16, (50_000, 4), dtype=np.uint16)
    candidate_counts = []
    original_admit = hamming._admit
    monkeypatch.setattr(
        hamming,
        "_admit",
        lambda *args: (candidate_counts.append(len(args[-1])), original_admit(*args)),
    )
    indexes, distances = search_codes(codes[:100] ^ np.uint16(1), codes, k=1)
    assert indexes.ravel().tolist() == list(range(100)) and set(distances.ravel()) == {
        4
    }
    assert sum(candidate_counts) < 100 * 50


def test_binarize_vector_packs_sign_bits(spark):
    vectors = [([1.0, -1.0, 0.0, float("nan"), None] + [2.0] * 13,), ([1.0],), (None,)]
    codes_df = spark.createDataFrame(vectors, "vector array<float>").select(
        binarize_vector(F.col("vector"), 18)
    )
    assert [row[0] for row in codes_df.collect()] == [
        [0b1000011111111111, 0b11],
        None,
        None,
    ]


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [], CODES_SCHEMA)
    codes_df = documents(spark, [(1, [1])], CODES_SCHEMA)
    assert (
        find_nearest_codes(empty_df, codes_df).collect()
        == find_nearest_codes(codes_df, empty_df).collect()
        == []
    )


def test_job_has_full_recall(spark, sample):
    embeddings = pd.read_parquet(f"{sample}/embeddings.parquet")
    corpus = [
        (int(row.vec_id), np.packbits(row.embedding > 0).tolist())
        for row in embeddings.itertuples()
    ]
    queries = [row for row in corpus if row[0] % 20 == 0]
    assert sort_rows(nearest_embeddings(spark, sample)) == sort_rows(
        brute_force_knn(queries, corpus, 10)
    )
