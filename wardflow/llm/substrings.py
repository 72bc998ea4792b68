"""Exact substring deduplication with a count-min sketch prefilter.

Documents are hash-partitioned once into blocks of bounded size, and Spark reads that shuffle three times:

1. Build a sketch of each block's windows, then merge the sketches to find candidates with an estimated
   count of at least two. A count-min sketch never underestimates, so there are no false negatives.
2. Group only the candidates by their 96-bit fingerprints to eliminate false positives.
3. Remove the words covered by duplicate windows from each block.

A fixed-size sketch would saturate and stop filtering, so this one grows with the corpus. It is split
into shards that stay on the executors. Each block deduplicates its windows and emits one packed row per
shard, so a passage shared by most documents does not cause data skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wardflow.llm.frames import group_for_cogroup, count_text_bytes
from wardflow.llm.ragged import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_sums,
    run_start_mask,
    unpack,
)
from wardflow.llm.words import Words, mix64, hash_windows

WINDOW_WORDS = 35
BLOCK_BYTES = 4 << 20

_BLOCKS_PER_SHARD = 3
_OCCURRENCE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u4"), ("position", "<i4")])
_NO_POSITION = -1
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<first_word: bigint, n_words: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    sketch_depth: int = 3,
    counters_per_window: float = 4,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including the
    first, and duplicates within one document count. Returns one row per input row: ``doc_id``, the remaining
    ``text`` with its original spacing, ``n_words``, ``n_removed`` and the ``removed`` word spans.

    Task memory is bounded by about 30 times ``block_bytes``; larger blocks pack the shuffled rows more
    efficiently. The sketch dimensions affect only the cost: the default false positive rate is 1%.

    Null text stays null and has zero words. Texts shorter than the window are unchanged, and long texts
    are not truncated. Windows in duplicate rows count as duplicates. ``doc_id`` may be null or non-unique,
    other columns are ignored, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    n_blocks = max(
        math.ceil(count_text_bytes(docs) / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = math.ceil(n_blocks / _BLOCKS_PER_SHARD)
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    partitioned_docs = docs.select(
        block_id.alias("block"), "doc_id", "text"
    ).repartition("block")

    sketches = _group_by_block(partitioned_docs).applyInArrow(
        lambda block: _sketch_block(block, window, n_shards),
        "block bigint, shard bigint, entries binary",
    )
    candidate_keys = sketches.groupBy("shard").applyInArrow(
        lambda parts: _merge_sketches(parts, sketch_depth, counters_per_window),
        "block bigint, shard bigint, keys binary",
    )
    fingerprints = (
        _group_by_block(partitioned_docs)
        .cogroup(_group_by_block(candidate_keys))
        .applyInArrow(
            lambda block, candidates: _fingerprint_candidates(
                block, candidates, window, n_shards
            ),
            "block bigint, shard bigint, occurrences binary, settled binary",
        )
    )
    duplicate_windows = fingerprints.groupBy("shard").applyInArrow(
        _find_cross_block_duplicates, "block bigint, confirmed binary, settled binary"
    )
    return (
        _group_by_block(partitioned_docs)
        .cogroup(_group_by_block(duplicate_windows))
        .applyInArrow(
            lambda block, duplicates: _remove_block_passages(block, duplicates, window),
            f"doc_id {partitioned_docs.schema['doc_id'].dataType.simpleString()}, {_RESULT_SCHEMA}",
        )
    )


def _group_by_block(df: DataFrame) -> GroupedData:
    return group_for_cogroup(df, "block")


def _read_block(block: pa.Table) -> tuple[pa.Table, Words]:
    """Sort and tokenize a block, so that word positions are deterministic across passes and task retries."""
    block = block.sort_by("text")
    return block, Words.split(block["text"].combine_chunks())


def _window_starts(words: Words, window: int) -> np.ndarray:
    return concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))


def _sketch_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Build keys with the shard id in the upper 32 bits, then 31 bits that select counters, then one spare bit."""
    return (hashes >> 32) * np.uint64(shards) >> 32 << 32 | hashes & np.uint64(
        0xFFFFFFFE
    )


def _route_to_shards(
    block: pa.Table, sorted_shards: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Return the key columns for one row per shard, and the offsets that split the values across those rows."""
    run_starts = np.flatnonzero(run_start_mask(sorted_shards))
    key_columns = {
        "block": pa.repeat(block["block"][0], len(run_starts)),
        "shard": sorted_shards[run_starts].astype(np.int64),
    }
    return key_columns, np.append(run_starts, len(sorted_shards))


def _sketch_block(block: pa.Table, window: int, shards: int) -> pa.Table:
    """Build a block's sparse sketch: its distinct keys, with the lowest bit set where the count exceeds one."""
    block, words = _read_block(block)
    keys = np.sort(
        _sketch_keys(
            hash_windows(words.hashes(), window)[_window_starts(words, window)], shards
        )
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    entries = keys[run_starts].astype(np.uint32) | (
        np.diff(run_starts, append=len(keys)) > 1
    )
    key_columns, offsets = _route_to_shards(block, keys[run_starts] >> 32)
    return pa.table(key_columns | {"entries": pack(entries, offsets)})


def _merge_sketches(
    parts: pa.Table, depth: int, counters_per_window: float
) -> pa.Table:
    """Merge one shard of all sketches, and return each block's keys with an estimated count above one."""
    entries, offsets = unpack(parts["entries"], np.uint32)
    keys = entries >> 1 << 1
    counts = 1 + (entries & 1)
    width = math.ceil(counters_per_window * len(keys))
    is_candidate = np.ones(len(keys), dtype=bool)
    for row in range(depth):
        slots = (mix64(keys + np.uint64(row << 32)) % np.uint64(width)).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, slots, counts)
        is_candidate &= counters[slots] > 1
    return parts.select(["block", "shard"]).append_column(
        "keys", pack(keys[is_candidate], lengths_to_offsets(is_candidate)[offsets])
    )


def _sort_fingerprints(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices and, in sorted order, masks for first occurrences and for unique fingerprints."""
    order = np.lexsort((occurrences["low"], occurrences["high"]))
    is_first = run_start_mask(occurrences["high"][order], occurrences["low"][order])
    return order, is_first, is_first & np.roll(is_first, -1)


def _fingerprint_candidates(
    block: pa.Table, candidates: pa.Table, window: int, shards: int
) -> pa.Table:
    """Compute fingerprints for a block's candidate duplicate windows.

    A window that repeats within the block is already a known duplicate. It is represented in the grouping
    by one occurrence without a position. Its positions pass through in ``settled``, split evenly across rows.
    """
    block, words = _read_block(block)
    keys, offsets = unpack(candidates["keys"], np.uint32)
    candidate_keys = (
        np.repeat(candidates["shard"].to_numpy().astype(np.uint64), np.diff(offsets))
        << 32
        | keys
    )
    word_hashes = words.hashes()
    starts = _window_starts(words, window)
    hashes = hash_windows(word_hashes, window)
    starts = starts[
        pc.is_in(
            _sketch_keys(hashes[starts], shards), pa.array(candidate_keys)
        ).to_numpy(zero_copy_only=False)
    ]

    occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
    occurrences["high"], occurrences["position"] = hashes[starts], starts
    occurrences["low"] = hash_windows(word_hashes, window, seed=1)[starts]
    order, is_first, is_unique = _sort_fingerprints(occurrences)
    occurrences = occurrences[order]
    local_duplicates = occurrences["position"][~is_unique]
    occurrences["position"][~is_unique] = _NO_POSITION

    key_columns, offsets = _route_to_shards(
        block, _sketch_keys(occurrences["high"][is_first], shards) >> 32
    )
    local_offsets = np.linspace(0, len(local_duplicates), len(offsets), dtype=np.int64)
    return pa.table(
        key_columns
        | {
            "occurrences": pack(occurrences[is_first], offsets),
            "settled": pack(local_duplicates, local_offsets),
        }
    )


def _find_cross_block_duplicates(parts: pa.Table) -> pa.Table:
    """Return, for each block, the positions of windows that also occur in another block."""
    occurrences, offsets = unpack(parts["occurrences"], _OCCURRENCE_DTYPE)
    order, _, is_unique = _sort_fingerprints(occurrences)
    is_duplicate = occurrences["position"] != _NO_POSITION
    is_duplicate[order[is_unique]] = False
    confirmed = pack(
        occurrences["position"][is_duplicate], lengths_to_offsets(is_duplicate)[offsets]
    )
    return pa.table(
        {"block": parts["block"], "confirmed": confirmed, "settled": parts["settled"]}
    )


def _remove_block_passages(
    block: pa.Table, duplicates: pa.Table, window: int
) -> pa.Table:
    block, words = _read_block(block)
    starts = np.sort(
        np.concatenate(
            [unpack(duplicates[name], np.int32)[0] for name in ("confirmed", "settled")]
        )
    )
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    is_span_start = run_start_mask(doc_indices) | (np.diff(starts, prepend=0) > window)
    span_docs = doc_indices[is_span_start]
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window

    # Each span includes its trailing whitespace. Delete spans in reverse order so earlier offsets stay valid.
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    byte_offsets = np.append(words.starts, len(words.data))
    byte_ranges = np.stack(
        [
            span_docs,
            *(
                byte_offsets[bound] - words.text_starts[span_docs]
                for bound in (span_starts, span_ends)
            ),
        ],
        axis=1,
    )
    for row in set(span_docs.tolist()):
        texts[row] = bytearray(texts[row])
    for row, start_byte, end_byte in byte_ranges[::-1].tolist():
        del texts[row][start_byte:end_byte]

    lengths = (span_ends - span_starts).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[span_docs], lengths], ["first_word", "n_words"]
    )
    span_offsets = np.searchsorted(span_docs, np.arange(len(texts) + 1))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": row_sums(lengths, span_offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )
