"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Each code is split into ``m`` 16-bit segments, with one hash table per segment. Step ``s`` probes table
``s % m`` at distance exactly ``s // m`` from the query's segment. Any code not found in steps 0 to ``s`` differs
in more than ``s`` bits, so a query terminates once its k-th verified distance is at most ``s`` (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012).

Spark prunes duplicate codes, hash-partitions the corpus into shards and the queries into blocks, and merges
the per-shard results. Each task holds one shard and one block, both of bounded size.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardflow.functions.barrier import with_pushdown_barrier
from wardflow.llm.frames import materialize
from wardflow.llm.ragged import (
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

SEGMENT_BITS = 16
ROWS_PER_SHARD = 1 << 20
QUERIES_PER_BLOCK = 1 << 16

_CANDIDATE_BATCH_SIZE = 1 << 19
_EMPTY_SLOT = np.iinfo(np.int64).max


def binarize_vector(vector: Column, bits: int) -> Column:
    """Encode a vector as an array of 16-bit segments, with one bit per component, set if it is positive.

    Null and NaN components map to zero. Returns null if the vector is null or its length is not ``bits``.
    """

    def append_bit(segment: Column, component: Column) -> Column:
        return segment * 2 + F.when((component > 0) & ~F.isnan(component), 1).otherwise(
            0
        )

    starts = range(1, bits + 1, SEGMENT_BITS)
    segments = (
        F.aggregate(F.slice(vector, start, SEGMENT_BITS), F.lit(0), append_bit)
        for start in starts
    )
    return F.when(F.size(vector) == bits, F.array(*segments))


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the ``k`` nearest ``corpus`` rows to each query by Hamming distance, breaking ties by lowest ID.

    Both inputs have a bigint ``id`` and a ``code``, an array of 16-bit segments. Returns ``query_id``,
    a 1-based ``rank``, ``neighbour_id`` and ``distance``. A query that is also in the corpus matches itself.

    Rows with a null ID, a null or empty code, or a null or out-of-range segment are dropped, and codes of
    different lengths are never compared. Input rows are deduplicated. If the corpus has fewer than ``k`` rows,
    all of them are returned. An empty input produces an empty result, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k has to be positive")
    queries = materialize(_filter_valid_codes(queries))
    # Only the k lowest IDs per code can appear in a result. Spark applies this limit before the shuffle.
    candidates_df = materialize(
        _top_k_per_group(_filter_valid_codes(corpus), k, ["code"], ["id"]).drop("rank")
    )
    query_codes_df = queries.select("code").distinct()

    num_shards = max(math.ceil(candidates_df.count() / rows_per_shard), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(queries.count() / queries_per_block),
        math.ceil(parallelism / num_shards),
    )

    def group_by_tile(
        rows: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucket_id = (
            F.pmod(F.xxhash64(*rows.columns), F.lit(num_buckets))
            .cast("int")
            .alias(bucket_col)
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
            replica_col
        )
        tiled_df = rows.select(
            "*", F.size("code").alias("segments"), bucket_id, replica_id
        )
        return tiled_df.repartition(2 * num_shards * num_blocks, *tile_keys).groupBy(
            *tile_keys
        )

    tile_keys = ("segments", "shard", "block")
    tile_results_df = (
        group_by_tile(query_codes_df, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(candidates_df, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k),
            "code array<int>, id bigint, distance int",
        )
    )
    top_k_df = _top_k_per_group(
        tile_results_df, k, ["code"], ["distance", "id"]
    ).withColumnRenamed("id", "neighbour_id")
    return queries.join(top_k_df, "code").selectExpr(
        "id AS query_id", "rank", "neighbour_id", "distance"
    )


def search_codes(
    queries: np.ndarray, codes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each query's ``k`` nearest codes. Requires at least ``k`` codes."""
    num_segments = codes.shape[1]
    rows_by_value = np.argsort(codes.T, axis=1, kind="stable")
    bucket_offsets = [
        lengths_to_offsets(np.bincount(values, minlength=1 << SEGMENT_BITS))
        for values in codes.T
    ]
    all_masks = np.arange(1 << SEGMENT_BITS)

    # Pack the distance into the high 32 bits and the row index into the low 32, so sorting breaks ties by row.
    best = np.full((len(queries), k), _EMPTY_SLOT)
    active_queries = np.arange(len(queries))
    for step in count():
        radius, segment = divmod(step, num_segments)
        flip_masks = all_masks[np.bitwise_count(all_masks) == radius]
        for query_slice in iter_bounded_slices(
            np.full(len(active_queries), len(flip_masks)), _CANDIDATE_BATCH_SIZE
        ):
            probes = (
                queries[active_queries[query_slice], segment, None] ^ flip_masks
            ).ravel()
            query_idx = np.repeat(active_queries[query_slice], len(flip_masks))
            starts = bucket_offsets[segment][probes]
            sizes = bucket_offsets[segment][probes + 1] - starts
            for probe_slice in iter_bounded_slices(sizes, _CANDIDATE_BATCH_SIZE):
                rows = rows_by_value[
                    segment, concat_ranges(starts[probe_slice], sizes[probe_slice])
                ]
                _admit(
                    best,
                    queries,
                    codes,
                    np.repeat(query_idx[probe_slice], sizes[probe_slice]),
                    rows,
                )
        active_queries = active_queries[best[active_queries, -1] >> 32 > step]
        if not len(active_queries):
            return best & 0xFFFFFFFF, best >> 32


def _admit(
    best: np.ndarray,
    queries: np.ndarray,
    codes: np.ndarray,
    askers: np.ndarray,
    rows: np.ndarray,
) -> None:
    """Compute full Hamming distances for candidates and merge them in place into each query's top k in ``best``.

    ``askers`` and ``rows`` are parallel arrays of indices into ``queries`` and ``codes``.
    """
    k = best.shape[1]
    segment_distances = np.bitwise_count(
        queries.take(askers, axis=0) ^ codes.take(rows, axis=0)
    )
    entries = np.einsum("cs->c", segment_distances, dtype=np.int64) << 32 | rows
    is_better = entries < best[askers, -1]
    updated = np.unique(askers[is_better])
    askers = np.concatenate([askers[is_better], np.repeat(updated, k)])
    entries = np.concatenate([entries[is_better], best[updated].ravel()])
    order = np.lexsort((entries, askers))
    askers, entries = askers[order], entries[order]
    # Deduplicate candidates, since multiple hash tables can return the same row.
    keep_mask = run_start_mask(askers, entries) | (entries == _EMPTY_SLOT)
    best[updated] = entries[keep_mask][
        np.searchsorted(askers[keep_mask], updated)[:, None] + np.arange(k)
    ]


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    def to_code_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["code"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.uint16)
            .reshape(table.num_rows, -1)
        )

    shard, k = shard.sort_by("id"), min(k, shard.num_rows)
    rows = distances = np.empty(0, np.int64)
    if block.num_rows and k:
        rows, distances = search_codes(to_code_matrix(block), to_code_matrix(shard), k)
    return pa.table(
        {
            "code": block["code"]
            .take(np.repeat(np.arange(block.num_rows), k))
            .cast(pa.list_(pa.int32())),
            "id": shard["id"].take(rows.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }
    )


def _filter_valid_codes(rows: DataFrame) -> DataFrame:
    is_valid_code = f"size(code) > 0 AND forall(code, segment -> segment BETWEEN 0 AND {(1 << SEGMENT_BITS) - 1})"
    typed_df = with_pushdown_barrier(
        rows.selectExpr("bigint(id) AS id", "CAST(code AS array<int>) AS code"), "code"
    )
    return typed_df.where(f"id IS NOT NULL AND {is_valid_code}").distinct()


def _top_k_per_group(
    rows: DataFrame, k: int, group_cols: list[str], order: list[str]
) -> DataFrame:
    ranked_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked_df.where(F.col("rank") <= k)
