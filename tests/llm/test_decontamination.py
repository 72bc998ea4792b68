import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    ascii_lower,
    sort_rows,
    documents,
    edge_case_rows,
    generate_words,
)
from wardflow.llm.decontamination import (
    drop_contaminated,
    find_longest_matches,
    with_benchmark_matches,
)
from wardflow.llm.jobs import benchmark_contamination
from wardflow.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_matches(rows, items):
    """Yield each document's ID, word count, matched word count and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = extract_terms(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = extract_terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids)
        )


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted(tokens):
    tokens = [*tokens, -1]
    assert SuffixArray.build(np.array(tokens)).suffixes.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "part_bytes": 500}])
def test_benchmark_overlap_matches_brute_force(spark, sizes):
    rng = random.Random(10)
    texts = [
        generate_words(rng, length, 10**6) for length in (3, 9, 10, 11, 40, 40)
    ] + [["la"] * 15, ["x"]]
    texts.append(texts[4][20:] + texts[5][:15])
    items = [
        *enumerate(map(" ".join, texts)),
        (4, " ".join(texts[4])),
        (None, "nul"),
        (20, None),
        (21, "?!"),
    ]
    rows = [
        (100, "la " * 500),
        (101, "la " * 9),
        (102, " ".join(texts[2][:5])),
        (103, " ".join(texts[2][5:])),
    ]
    for doc_id in range(80):
        excerpts = [
            rng.choice(texts)[rng.randrange(3) :][: rng.randint(8, 45)]
            for _ in range(2)
        ]
        words = (
            generate_words(rng, doc_id % 7)
            + [word.upper() for excerpt in excerpts for word in excerpt]
            + generate_words(rng, doc_id % 3)
        )
        rows.append((doc_id, rng.choice([" ", ", ", "_"]).join(words)))
    rows += edge_case_rows()
    result = with_benchmark_matches(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA), **sizes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            sorted({str(m.item_id) for m in row.matches}),
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_matches(rows, items))


def test_matches_are_maximal_with_correct_offsets(spark):
    docs = documents(spark, [(1, "z, B c d e; z a b"), (2, "c d z"), (3, None)])
    benchmark_df = spark.createDataFrame([(7, "a b c d e f")], BENCHMARK_SCHEMA)
    result = (
        with_benchmark_matches(docs, benchmark_df, window=3).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.matches)) for row in result] == [[(1, 4, 7, 1)], [], []]

    assert sort_rows(find_longest_matches(docs, benchmark_df, shard_bytes=5)) == [
        (7, 0, 2, 1, 6),
        (7, 1, 4, 1, 1),
        (7, 2, 3, 1, 2),
        (7, 3, 2, 1, 3),
        (7, 4, 1, 1, 4),
    ]
    assert sort_rows(drop_contaminated(docs, benchmark_df, window=3)) == sort_rows(
        docs.where("doc_id > 1")
    )


def test_handles_empty_inputs(spark):
    empty_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    benchmark_df = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    assert drop_contaminated(documents(spark, [(1, "a")]), empty_df).count() == 1
    assert drop_contaminated(documents(spark, []), benchmark_df).count() == 0
    assert find_longest_matches(documents(spark, [(1, "")]), benchmark_df).count() == 0


def test_job_matches_brute_force(spark, sample, sample_rows):
    items = (
        spark.read.parquet(f"{sample}/benchmark.parquet")
        .select("item_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_matches(sample_rows, items)
    ]
    assert sort_rows(benchmark_contamination(spark, sample)) == sort_rows(expected)
