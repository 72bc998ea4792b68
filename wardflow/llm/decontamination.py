"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into size-bounded shards, builds a word-level suffix array per shard,
and binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. Words are
runs of ASCII letters, digits and non-ASCII characters, and are compared exactly after lowercasing A-Z.

The benchmark is partitioned by size before it is sent to the tasks, with one corpus scan per partition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import (
    materialize,
    count_text_bytes,
    iter_text_slices,
    with_text_columns,
)
from wardflow.llm.ragged import iter_bounded_slices, concat_ranges
from wardflow.llm.suffix_array import NumberedTexts, SuffixArray

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_PART_BYTES = 8 << 20

_OCCURRENCE_BATCH_SIZE = 1 << 20
# Matches are sorted by start, so each contributes only the words past the maximum end offset seen so far.
_COVERED_WORDS_SQL = """
aggregate(matches, named_struct('covered', 0L, 'reached', 0L), (seen, match) -> named_struct(
    'covered', seen.covered + greatest(match.first_word + match.n_words - greatest(match.first_word, seen.reached), 0),
    'reached', greatest(seen.reached, match.first_word + match.n_words))).covered
"""


@dataclass(frozen=True)
class _BenchmarkItems:
    ids: pa.Array
    texts: NumberedTexts


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, the ``matches`` against ``benchmark``, and ``n_hit``, the number of words they cover.

    ``benchmark`` has ``item_id`` and ``text``. A match is a maximal run of words common to both texts that
    is at least ``window`` words long or spans an entire item. Each match contains ``first_word`` (its offset
    in the document), ``n_words``, ``item_id`` and ``item_word`` (its offset in the item).

    Null and empty texts have no words or matches, and long texts are not truncated. Document rows are
    processed independently; benchmark rows are deduplicated. IDs may be null or duplicated. If either input is
    empty, there are no matches. Other columns pass through unless they share a name with an added column.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = f"array<struct<first_word: bigint, n_words: bigint, item_id: {id_type}, item_word: bigint>>"
    result_df = docs.drop("n_words", "matches", "n_hit").select(
        F.struct("*").alias("row"), F.array().cast(match_type).alias("matches")
    )
    for partition_id, items in enumerate(
        _iter_benchmark_partitions(benchmark, part_bytes)
    ):
        input_df = (materialize(result_df) if partition_id else result_df).withColumn(
            "text", F.col("row.text")
        )
        search = partial(_match_shard, items=items, window=window)
        matched_df = with_text_columns(
            input_df, search, f"n_words bigint, found {match_type}", shard_bytes
        )
        result_df = matched_df.select(
            "row",
            "n_words",
            F.sort_array(F.concat("matches", "found")).alias("matches"),
        )
    return result_df.selectExpr(
        "row.*", "n_words", "matches", f"{_COVERED_WORDS_SQL} AS n_hit"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which ``with_benchmark_matches`` finds no matches, with all columns unchanged."""
    annotated_df = with_benchmark_matches(
        docs.select(F.struct("*").alias("document"), "text"), benchmark, window
    )
    return annotated_df.where("size(matches) = 0").select("document.*")


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Find the longest prefix of each benchmark item suffix that occurs in any document, with no minimum length.

    Returns ``item_id``, ``item_word`` (the offset of the suffix), ``n_words``, and the ``doc_id`` and
    ``first_word`` of one occurrence. Suffixes whose first word is not in the corpus are omitted.
    """
    item_type = benchmark.schema["item_id"].dataType
    doc_type = docs.schema["doc_id"].dataType
    schema = (
        f"item_id {item_type.simpleString()}, item_word bigint, "
        f"n_words bigint, doc_id {doc_type.simpleString()}, first_word bigint"
    )

    def select_longest_per_suffix(matches_df: DataFrame) -> DataFrame:
        longest = F.max(F.struct("n_words", "doc_id", "first_word")).alias("best")
        return (
            matches_df.groupBy("item_id", "item_word")
            .agg(longest)
            .select("item_id", "item_word", "best.*")
        )

    texts_df = docs.select("doc_id", "text")
    partition_results = []
    for items in _iter_benchmark_partitions(benchmark, part_bytes):
        search = partial(_find_longest_in_shards, items=items, shard_bytes=shard_bytes)
        partition_results.append(
            materialize(select_longest_per_suffix(texts_df.mapInArrow(search, schema)))
        )
    return select_longest_per_suffix(reduce(DataFrame.union, partition_results))


def _iter_benchmark_partitions(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[_BenchmarkItems]:
    num_partitions = max(math.ceil(count_text_bytes(benchmark) / part_bytes), 1)
    for partition_id in range(num_partitions):
        in_partition = (
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions)) == partition_id
        )
        table = (
            benchmark.where(in_partition).select("item_id", "text").distinct().toArrow()
        )
        yield _BenchmarkItems(
            table["item_id"].combine_chunks(),
            NumberedTexts.of(table["text"].combine_chunks()),
        )


def _match_shard(texts: pa.Array, items: _BenchmarkItems, window: int) -> dict:
    shard = NumberedTexts.of(texts)
    index = SuffixArray.build(shard.tokens)
    pattern = items.texts.tokens_in(shard.vocabulary)
    min_lengths = np.repeat(
        np.minimum(items.texts.lengths, window), items.texts.lengths + 1
    )
    match_chunks = [np.empty((3, 0), np.int64)]
    for length, starts, low, high in index.search(pattern):
        counts = np.where(length >= min_lengths[starts], high - low, 0)
        for chunk in iter_bounded_slices(counts, _OCCURRENCE_BATCH_SIZE):
            doc_pos = index.suffixes[concat_ranges(low[chunk], counts[chunk])]
            item_pos = np.repeat(starts[chunk], counts[chunk])
            # Skip matches that can be extended to the left, as they are suffixes of longer matches.
            is_left_maximal = (pattern[item_pos - 1] < 0) | (
                pattern[item_pos - 1] != shard.tokens[doc_pos - 1]
            )
            match_chunks.append(
                np.stack(
                    [
                        doc_pos[is_left_maximal],
                        item_pos[is_left_maximal],
                        np.full(is_left_maximal.sum(), length),
                    ]
                )
            )

    matches = np.concatenate(match_chunks, axis=1)
    doc_pos, item_pos, lengths = matches[:, np.argsort(matches[0])]
    (doc_idx, first_word), (item_idx, item_word) = shard.locate(
        doc_pos
    ), items.texts.locate(item_pos)
    fields = {
        "first_word": first_word,
        "n_words": lengths,
        "item_id": items.ids.take(item_idx),
        "item_word": item_word,
    }
    offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    matches_by_doc = pa.ListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
    return {"n_words": shard.lengths, "found": matches_by_doc}


def _find_longest_in_shards(
    batches: Iterator[pa.RecordBatch], items: _BenchmarkItems, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    max_lengths = np.zeros(len(items.texts.tokens), np.int64)
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], shard_bytes):
            shard = NumberedTexts.of(texts)
            index = SuffixArray.build(shard.tokens)
            doc_pos = np.full(len(max_lengths), -1)
            for length, starts, low, _ in index.search(
                items.texts.tokens_in(shard.vocabulary)
            ):
                is_longer = length > max_lengths[starts]
                max_lengths[starts[is_longer]], doc_pos[starts[is_longer]] = (
                    length,
                    index.suffixes[low[is_longer]],
                )
            updated = np.flatnonzero(doc_pos >= 0)
            (doc_idx, first_word), (item_idx, item_word) = shard.locate(
                doc_pos[updated]
            ), items.texts.locate(updated)
            suffix_cols = {
                "item_id": items.ids.take(item_idx),
                "item_word": item_word,
                "n_words": max_lengths[updated],
            }
            location_cols = {
                "doc_id": batch["doc_id"].take(row_offset + doc_idx),
                "first_word": first_word,
            }
            yield pa.record_batch(suffix_cols | location_cols)
            row_offset += len(texts)
