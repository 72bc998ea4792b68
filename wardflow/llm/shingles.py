"""Shingling, MinHash signatures and exact Jaccard similarity for batches of texts."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from wardflow.llm.words import CASELESS, Words, mix64, hash_windows

# In each LSH tree, a text's label is a sequence of MinHash digits. The prefix selects a bucket (region),
# and the remaining digits (tail), truncated to one byte each, form the sort key within that bucket.
REGION_DIGITS, TAIL_DIGITS = 4, 4

_SHINGLE_BATCH_SIZE = 512


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as values and offsets.

    A text with fewer than ``shingle_words`` words produces one shingle, or none if it has no words.
    """
    words = Words.split(texts, CASELESS)
    padding = shingle_words - 1
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts - padding, words.counts > 0)
    hashes = hash_windows(padded, shingle_words)[
        concat_ranges(words.offsets[:-1] + padding * np.arange(len(texts)), counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes, lengths_to_row_indices(counts))
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def shingle_column(texts: pa.Array, shingle_words: int) -> dict:
    hashes, offsets = build_shingle_sets(texts, shingle_words)
    return {"shingles": pa.ListArray.from_arrays(offsets, hashes.view(np.int64))}


def signature_columns(texts: pa.Array, shingle_words: int, trees: int) -> dict:
    """Compute each text's shingle count, and its region and tail in every LSH tree."""
    hashes, offsets = build_shingle_sets(texts, shingle_words)
    n_digits = REGION_DIGITS + TAIL_DIGITS
    # The hashes are already random, so an odd multiplier is enough to act as a MinHash permutation.
    multipliers = (
        mix64(np.arange(1, trees * n_digits + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    hashes32 = hashes.astype(np.uint32)[:, None]
    signatures = np.full(
        (len(texts), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    for row, (start, end) in zip(signatures, pairwise(offsets.tolist()), strict=True):
        for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (
                    hashes32[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
                    * multipliers
                ).min(axis=0),
                out=row,
            )

    labels = signatures.reshape(-1, n_digits).astype(np.uint64)
    regions = mix64(np.tile(np.arange(trees, dtype=np.uint64), len(texts)))
    for digit in labels[:, :REGION_DIGITS].T:
        regions = mix64(regions + digit)
    tails = mix64(labels[:, REGION_DIGITS:]).astype(np.uint8).view(">u4").ravel()
    label_offsets = np.arange(len(texts) + 1) * trees
    return {
        "n_shingles": np.diff(offsets),
        "regions": pa.ListArray.from_arrays(label_offsets, regions.view(np.int64)),
        "tails": pa.ListArray.from_arrays(label_offsets, tails.astype(np.int32)),
    }


def find_similar_component_pairs(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return distinct ``component`` pairs for left and right rows whose ``shingles`` meet the Jaccard ``threshold``."""
    edges = set()
    if left.num_rows and right.num_rows:
        sizes = pc.list_value_length(right["shingles"]).to_numpy()
        components = right["component"].to_numpy()
        shingles = pc.list_flatten(right["shingles"]).to_numpy()
        order = np.argsort(shingles)
        shingles = shingles[order]
        row_indices = lengths_to_row_indices(sizes)[order]
        for left_component, left_shingles in zip(
            left["component"].to_pylist(), left["shingles"].to_numpy(), strict=True
        ):
            starts = np.searchsorted(shingles, left_shingles)
            ends = np.searchsorted(shingles, left_shingles, side="right")
            overlap = np.bincount(
                row_indices[concat_ranges(starts, ends - starts)], minlength=len(sizes)
            )
            is_similar = threshold.denominator * overlap >= threshold.numerator * (
                len(left_shingles) + sizes - overlap
            )
            edges.update(
                (left_component, right_component)
                for right_component in np.unique(components[is_similar]).tolist()
            )
    endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})
