"""Document quality classifier based on random-indexing word vectors.

Every word has a sparse random index vector, derived from its hash. Its context vector is the sum of the
index vectors of its neighbours across the corpus (Sahlgren, "An introduction to random indexing", 2005).
Word shapes also have index vectors, which provide a signal for words too rare to have a useful context
vector. The vectors are pooled per document and scored by a small neural network.

Words are hashed into a fixed-size table, so the model takes 2 MB regardless of corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.frames import iter_text_slices, with_text_columns
from wardflow.llm.network import Network, fit_network
from wardflow.llm.ragged import lengths_to_row_indices, pack, row_sums, run_start_mask
from wardflow.llm.words import Words, mix64

MAX_TRAINING_ROWS = 20_000

_TABLE_ROWS = 1 << 16
_TABLE_PARTS = 256
_DIMENSIONS = 32
_INDEX_VECTOR_NONZEROS = 2
# Context vectors are scaled to this L2 norm and quantized to int8.
_QUANTIZATION_SCALE = 127
_NUM_FEATURES = 3 * _DIMENSIONS + 5


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Train word vectors on all texts, and the network on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Sampling is hash-based, so training
    is deterministic. Labels with any other value, a null id or no matching document are ignored, as are
    conflicting labels. Duplicate rows count once in the sample. If a class has no examples, all documents
    get the same score, which is 0.5 when there are no labels at all.
    """
    texts = docs.select("doc_id", "text")
    vectors = learn_word_vectors(texts)
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .where("label = highest")
    )
    sampled_labels = (
        valid_labels.join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = with_text_columns(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        lambda batch: {
            "features": pack(
                _pool_features(batch, vectors).ravel(),
                np.arange(len(batch) + 1) * _NUM_FEATURES,
            )
        },
        "features binary",
    )
    # Deduplicate by doc_id so that duplicate ids cannot push the sample past max_rows.
    sample = sorted(
        examples.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .collect()
    )
    features = np.frombuffer(
        b"".join(row.features for row in sample), np.float32
    ).reshape(-1, _NUM_FEATURES)
    return QualityModel(
        vectors, fit_network(features, np.array([row.label for row in sample]))
    )


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its full ``text``.

    Null text is scored as an empty string, and identical texts get identical scores. Rows are neither
    dropped nor shuffled. An existing ``score`` is overwritten, and all other columns are preserved.
    """
    return with_text_columns(
        docs,
        lambda texts: {
            "score": model.network.probabilities(
                _pool_features(texts, model.word_vectors)
            )
        },
        "score double",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all their columns unchanged."""
    scored = with_quality_scores(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") >= min_score).select("row.*")


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute context vectors over all texts. Per-task partial sums are shuffled, merged and quantized."""
    schema = "part bigint, sums binary"
    parts = (
        docs.select("text")
        .mapInArrow(_sum_context_vectors, schema)
        .repartition("part")
        .mapInArrow(_merge_partial_sums, schema)
    )
    vectors = np.zeros(
        (_TABLE_PARTS, _TABLE_ROWS // _TABLE_PARTS * _DIMENSIONS), np.int8
    )
    for part, quantized in parts.collect():
        vectors[part] = np.frombuffer(quantized, np.int8)
    return vectors.reshape(_TABLE_ROWS, _DIMENSIONS)


def _hash_to_row_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_TABLE_ROWS - 1)


def _index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimension and sign of each non-zero index vector entry, derived from the hashes' upper bytes."""
    for entry in range(_INDEX_VECTOR_NONZEROS):
        byte = (hashes >> (56 - 8 * entry)).astype(np.uint8)
        yield byte % _DIMENSIONS, 1 - 2 * (byte >> 7).astype(np.int32)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_TABLE_ROWS * _DIMENSIONS, np.int32)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            words = Words.split(texts)
            hashes = words.hashes()
            row_offsets = _hash_to_row_indices(hashes) * _DIMENSIONS
            same_text = ~run_start_mask(lengths_to_row_indices(words.counts))[1:]
            for dim, sign in _index_entries(hashes):
                np.add.at(sums, row_offsets[1:] + dim[:-1], sign[:-1] * same_text)
                np.add.at(sums, row_offsets[:-1] + dim[1:], sign[1:] * same_text)
    parts = sums.reshape(_TABLE_PARTS, -1)
    part_ids = np.flatnonzero(parts.any(axis=1))
    yield pa.record_batch(
        {
            "part": part_ids,
            "sums": pack(
                parts[part_ids].ravel(), np.arange(len(part_ids) + 1) * parts.shape[1]
            ),
        }
    )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(np.int64)
    for batch in batches:
        for part, sums in zip(batch["part"].to_pylist(), batch["sums"], strict=True):
            totals[part] = totals[part] + np.frombuffer(sums.as_buffer(), np.int32)
    if totals:
        yield pa.record_batch(
            {
                "part": list(totals),
                "sums": [_normalise_and_quantize(total) for total in totals.values()],
            }
        )


def _normalise_and_quantize(sums: np.ndarray) -> bytes:
    vectors = sums.reshape(-1, _DIMENSIONS)
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return np.rint(vectors * (_QUANTIZATION_SCALE / norms)).astype(np.int8).tobytes()


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape: its length bucket and the character classes of its first byte and last two bytes."""
    char_classes = np.zeros(256, np.int64)
    for class_id, (first, last) in enumerate([b"az", b"AZ", b"09", b",."], start=1):
        char_classes[first : last + 1] = class_id
    char_classes[128:] = char_classes[ord("a")]
    shapes = np.minimum((words.ends - words.starts) // 4, 4)
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes * 8 + char_classes[words.data[position]]
    return mix64(shapes.view(np.uint64) + 1)


def _pool_features(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Compute per-text features: context vector mean and standard deviation, mean shape vector, length and repetition."""
    words = Words.split(texts)
    word_ids = _hash_to_row_indices(words.hashes())
    counts = words.counts
    divisor = np.maximum(counts, 1)[:, None]
    sums, sum_squares = np.zeros((2, len(texts), _DIMENSIONS))
    distinct_counts = np.zeros(len(texts))
    for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        unique_ids, frequencies = np.unique(word_ids[start:end], return_counts=True)
        vectors = word_vectors[unique_ids] / np.float32(_QUANTIZATION_SCALE)
        sums[text_index] = np.einsum("w,wd->d", frequencies.astype(np.float32), vectors)
        sum_squares[text_index] = np.einsum(
            "w,wd->d", frequencies.astype(np.float32), vectors * vectors
        )
        distinct_counts[text_index] = len(unique_ids)
    means = sums / divisor
    stddevs = np.sqrt(np.maximum(sum_squares / divisor - means**2, 0))

    row_offsets = lengths_to_row_indices(counts) * _DIMENSIONS
    shape_sums = sum(
        np.bincount(row_offsets + dim, sign, sums.size)
        for dim, sign in _index_entries(_hash_word_shapes(words))
    )
    length_features = [
        np.log1p(counts),
        np.log1p(distinct_counts),
        1 / np.sqrt(1 + distinct_counts),
    ]
    consecutive_repeats = row_sums(
        ~run_start_mask(word_ids, row_offsets), words.offsets
    )
    repetition_features = [
        length_features[0] - length_features[1],
        consecutive_repeats / (counts + 3),
    ]
    pooled = [means, stddevs, shape_sums.reshape(sums.shape) / divisor]
    return np.column_stack([*pooled, *length_features, *repetition_features]).astype(
        np.float32
    )
