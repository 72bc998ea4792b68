import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows, documents, edge_case_rows, split_words
from wardflow.llm.jobs import plan_production_mixture, source_mix
from wardflow.llm.mixing import mix_sources, permute_index

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes):
    """Allocate a 150% token budget by weights 5, 2, 1, capping each source at 2x its size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)},
        {},
        1.5 * sum(sizes.values()),
    )
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def check_usage(usage, rows):
    assert sort_rows((row.doc_id, row.size, row.source) for row in usage) == sort_rows(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    source_sizes = Counter()
    sampled_counts = Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = compute_expected_targets(source_sizes)
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        assert abs(sampled_counts[row.source] - row.target) <= 0.5 + 1e-6


def test_meets_token_targets_with_edge_case_rows_and_sources(spark):
    sources = ["b", "a", None, "", "Z", "é", "￿", "😀"]
    rows = [
        (doc_id, text, sources[i % 8])
        for i, (doc_id, text) in enumerate(edge_case_rows())
    ]
    rows += [
        (1, "", "nothing but empty"),
        (2, "said twice", "a"),
        (2, "said twice", "a"),
    ]
    check_usage(
        plan_production_mixture(documents(spark, rows, DOCS_SCHEMA)).usage().collect(),
        rows,
    )


def test_blocks_contain_expected_tokens_and_shards_match_source_weights(spark):
    rng = random.Random(13)
    rows = [
        (i, " ".join(f"{i}:{j}" for j in range(rng.randrange(60))), "aaabbc"[i % 6])
        for i in range(600)
    ]
    docs = documents(spark, rows, DOCS_SCHEMA)
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 3), ("c", 0), ("absent", 9)], "source string, weight int"
    )
    settings = {
        "budget_share": 0.8,
        "max_epochs": 3,
        "block_tokens": 16,
        "blocks_per_shard": 200,
    }
    mixture = mix_sources(docs, weights_df, **settings)
    segments = mixture.texts(docs).collect()

    blocks = defaultdict(list)
    counts_by_shard = defaultdict(Counter)
    token_epoch_counts = Counter()
    for segment in segments:
        tokens = segment.text.split()
        assert tokens == [
            f"{segment.doc_id}:{segment.first_token + j}"
            for j in range(segment.n_tokens)
        ]
        assert segment.position == len(blocks[segment.shard, segment.slot])
        blocks[segment.shard, segment.slot] += tokens
        counts_by_shard[segment.shard][segment.source] += len(tokens)
        token_epoch_counts.update((token, segment.epoch) for token in tokens)
    assert set(token_epoch_counts.values()) == {1}
    assert (
        max(map(len, blocks.values())) == 16
        and sum(len(block) < 16 for block in blocks.values()) <= 3
    )
    assert len(counts_by_shard) > 3
    for tokens in counts_by_shard.values():
        assert tokens.keys() == {"a", "b"} and tokens[
            "b"
        ] / tokens.total() == pytest.approx(0.75, abs=0.1)

    sampled_counts = Counter(
        int(token.partition(":")[0]) for token, _ in token_epoch_counts
    )
    assert all(
        row.taken == sampled_counts[row.doc_id] for row in mixture.usage().collect()
    )
    assert sort_rows(
        mix_sources(docs.repartition(5), weights_df, **settings).texts(docs)
    ) == sort_rows(segments)
    assert sort_rows(
        mix_sources(docs, weights_df, seed=1, **settings).texts(docs)
    ) != sort_rows(segments)


def test_permute_index_produces_valid_permutation(spark):
    indexes_df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permutations = defaultdict(list)
    for size, permuted in indexes_df.select(
        "size", permute_index(F.col("index"), F.col("size"), F.lit(5))
    ).collect():
        permutations[size].append(permuted)
    assert all(sorted(permutations[size]) == list(range(size)) for size in range(1, 70))
    assert sum(index == permuted for index, permuted in enumerate(permutations[69])) < 6


def test_handles_empty_input(spark):
    docs = documents(spark, [], DOCS_SCHEMA)
    mixture = plan_production_mixture(docs)
    assert mixture.usage().collect() == mixture.texts(docs).collect() == []


def test_job_meets_token_targets(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text", "source")
        .collect()
    )
    check_usage(source_mix(spark, sample).collect(), rows)
