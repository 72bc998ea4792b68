import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpora import (
    sort_rows,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_words,
    split_words,
)
from wardflow.llm.jobs import deduplicated_lines
from wardflow.llm.lines import remove_similar_lines


def brute_force_deduplicate(rows, threshold):
    """Deduplicate lines by Jaccard similarity to all earlier lines. ``rows`` must be in corpus order."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(100).as_integer_ratio()
    )
    set_sizes = []
    inverted_index = defaultdict(list)
    results = {}
    for doc_id, text in dict.fromkeys(rows):
        retained_lines, n_lines, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            tokens = set(split_words(line))
            overlaps = np.zeros(len(set_sizes), int)
            for token in tokens:
                overlaps[inverted_index[token]] += 1
                inverted_index[token].append(len(set_sizes))
            if (
                tokens
                and (
                    denominator * overlaps
                    >= numerator * (len(tokens) + np.array(set_sizes) - overlaps)
                ).any()
            ):
                n_removed += 1
            else:
                retained_lines.append(line)
            n_lines += bool(tokens)
            set_sizes += [len(tokens)] * bool(tokens)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            n_lines,
            n_removed,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, threshold):
    docs = documents(spark, rows)
    ordered_rows = (
        docs.selectExpr("doc_id", "text", "xxhash64(text) AS hash")
        .orderBy("doc_id", "hash")
        .collect()
    )
    result = remove_similar_lines(docs, threshold).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    assert sort_rows(result) == sort_rows(
        brute_force_deduplicate([row[:2] for row in ordered_rows], threshold)
    )


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_matches_brute_force_near_threshold_across_line_lengths(spark, threshold):
    rng, lines = random.Random(2), []
    for length in [*range(1, 100), 159, 160, 161, 330]:
        variants = [[f"{word}.{length % 3}" for word in generate_words(rng, length)]]
        for _ in range(8):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randint(1, 2 + int(1.6 * length * (1 - threshold))),
                )
            )
        lines += [" ".join(words) for words in variants]
    lines += [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 12))) for _ in range(500)
    ]
    rng.shuffle(lines)
    assert_matches_brute_force(
        spark,
        [(i, "\n".join(lines[i::200])) for i in range(200)] + edge_case_rows(5000),
        threshold,
    )


def test_handles_threshold_boundary_pairs_differing_in_rarest_tokens(spark):
    rows = []
    for n_shared in range(1, 75):
        for n_unique in (n_shared // 4, n_shared // 4 + 1):
            for n_left in {0, n_unique // 2, n_unique}:
                prefix = f"{n_shared}-{n_unique}-{n_left}"
                shared_tokens = [f"{prefix}c{i}" for i in range(n_shared)]
                pair = [
                    shared_tokens + [f"{prefix}{side}{i}" for i in range(n)]
                    for side, n in (("a", n_left), ("b", n_unique - n_left))
                ]
                rows.append((len(rows), "\n".join(map(" ".join, pair))))
    assert_matches_brute_force(spark, rows, 0.8)


def test_handles_corpus_dominated_by_boilerplate(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (
            i,
            f"all rights are held {'by the owner ' * (i % 3 == 0)}n{rng.randrange(700)}",
        )
        for i in range(900)
    ]
    assert_matches_brute_force(spark, [*rows, (450, "all rights are held")], 0.8)


def test_removes_near_duplicates_of_already_removed_lines(spark):
    rows = [(2, "a b c d e f\n\n b  a d c\r"), (1, "a b c d\na b c d e\nA b c d")]
    result = remove_similar_lines(documents(spark, rows))
    assert sort_rows(result.select("doc_id", "text", "n_removed", "line")) == [
        (1, "a b c d\nA b c d", 1, "extra"),
        (2, "", 2, "extra"),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(documents(spark, []), 0.5)


def test_job_matches_brute_force(spark, sample, sample_rows):
    assert sort_rows(deduplicated_lines(spark, sample)) == sort_rows(
        brute_force_deduplicate(sorted(sample_rows), 0.8)
    )
