import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    sort_rows,
    documents,
    edge_case_rows,
    generate_words,
    split_words,
)
from wardflow.llm import substrings
from wardflow.llm.jobs import repeated_passages
from wardflow.llm.ragged import unpack
from wardflow.llm.substrings import remove_repeated_passages


def brute_force_deduplicate(rows, window):
    """Remove repeated n-grams and yield each document's ID, word count, removed word count and remaining text."""
    tokenized_docs = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(
        rows, tokenized_docs, doc_ngrams, strict=True
    ):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


@pytest.mark.parametrize("window, counters", [(35, 4), (3, 4), (35, 0.001), (1, 1)])
def test_removal_matches_brute_force_regardless_of_sketch_saturation(
    spark, window, counters
):
    rng = random.Random(1)
    passages = [generate_words(rng, length) for length in (34, 35, 36, 80)]
    rows = [
        (
            i,
            " ".join(
                generate_words(rng, i)
                + rng.choice(passages)
                + generate_words(rng, i % 3 * 20)
            ),
        )
        for i in range(90)
    ]
    rows += [(100, "again " * 36), (101, "once " * 35), *edge_case_rows()]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=20_000, counters_per_window=counters
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_deduplicate(rows, window))


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [
        (1, "keep\tthis\n a b  c and\n\nthat a b c"),
        (2, "a b c"),
        (3, "A b c"),
        (4, None),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), window=3).collect()
    }
    assert [result[i].text for i in (1, 2, 3, 4)] == [
        "keep\tthis\n and\n\nthat ",
        "",
        "A b c",
        None,
    ]
    assert [tuple(span) for span in result[1].removed] == [(2, 3), (7, 3)]


def test_merged_sketch_detects_all_duplicates_with_few_false_positives():
    shared_text = " ".join(f"shared{i}" for i in range(104))
    texts = [
        " ".join(f"own{block}x{i}" for i in range(20_000)) + " " + shared_text
        for block in (0, 1)
    ]
    blocks = [
        pa.table({"block": [block], "text": [text]}) for block, text in enumerate(texts)
    ]
    sketches = pa.concat_tables(
        substrings._sketch_block(block, window=5, shards=1) for block in blocks
    )
    candidate_keys, _ = unpack(
        substrings._merge_sketches(sketches, depth=3, counters_per_window=4)["keys"],
        np.uint32,
    )
    assert (np.unique(candidate_keys, return_counts=True)[1] == 2).sum() >= 100
    assert len(candidate_keys) < 200 + 0.02 * 40_000


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample, sample_rows):
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in brute_force_deduplicate(sample_rows, 35)
    ]
    assert sort_rows(repeated_passages(spark, sample)) == sort_rows(expected)
