import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    ascii_lower,
    sort_rows,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_words,
    split_words,
)
from wardflow.llm.jobs import near_duplicates
from wardflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wardflow.llm.shingles import signature_columns


def extract_shingles(text):
    words = split_words(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(rows):
    shingle_sets = [extract_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    cluster_ids = np.arange(len(rows))
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (len(shingles) + len(shingle_sets[j]) - overlap):
                cluster_ids[cluster_ids == cluster_ids[i]] = cluster_ids[j]
        for shingle in shingles:
            inverted_index[shingle].append(i)
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [rows[j][0] for j in np.flatnonzero(cluster_ids == cluster_ids[i])]
        min_doc_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[i]), min_doc_id, doc_id == min_doc_id


def assign_doc_ids(rng, texts):
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_clusters_transitive_duplicates_short_texts_and_edge_cases(spark):
    rng = random.Random(4)
    edit_chain = [generate_words(rng, 200)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 6))
    boundary_doc = [f"e{i}" for i in range(84)]
    texts = [
        *edit_chain,
        boundary_doc,
        boundary_doc[:64],
        boundary_doc[25:],
        ["Two", "words"],
        ["two", "WORDS"],
        ["two"],
        ["É"],
        ["é"],
    ]
    rows = (
        assign_doc_ids(rng, texts + [generate_words(rng, 100) for _ in range(30)])
        + edge_case_rows()
    )
    assert sort_rows(find_near_duplicate_groups(documents(spark, rows))) == sort_rows(
        brute_force_clusters(rows)
    )


def test_clusters_match_brute_force_with_skewed_lsh_buckets(spark, as_if_large):
    rng = random.Random(5)
    original = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    duplicate = generate_words(rng, 30)
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(2, 8)) for _ in range(250)),
        *[duplicate] * 200,
    ]
    texts += [passage + generate_words(rng, rng.randint(6, 40)) for _ in range(150)]
    texts += [passage[start : start + rng.randint(20, 40)] for start in range(0, 30, 3)]
    rows = assign_doc_ids(rng, texts)
    assert sort_rows(
        find_near_duplicate_groups(documents(spark, rows), shingles_per_tile=4000)
    ) == sort_rows(brute_force_clusters(rows))


def test_lsh_collision_rate_matches_theoretical_probability():
    pairs = [
        [" ".join(f"p{pair}w{i}" for i in range(n)) for n in (204, 154)]
        for pair in range(300)
    ]
    buckets = signature_columns(
        pa.array([text for pair in pairs for text in pair]), 5, 32
    )["regions"]
    left, right = buckets.flatten().to_numpy().reshape(300, 2, 32).transpose(1, 0, 2)
    collisions = (left == right).sum(axis=1)
    collision_prob = 0.75**4
    assert abs(collisions.mean() / 32 - collision_prob) < 0.02
    assert collisions.var() < 1.3 * 32 * collision_prob * (1 - collision_prob)


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (3, "a b c"),
        (2, "A b  c"),
        (2, "A b  c"),
        (2, "a B c"),
        (7, ""),
        (8, ""),
        (None, "x"),
        (None, "y"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        2: 1,
        7: 1,
        8: 1,
        None: 2,
    }


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample, sample_rows):
    assert sort_rows(near_duplicates(spark, sample)) == sort_rows(
        brute_force_clusters(sample_rows)
    )
