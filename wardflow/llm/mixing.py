"""Weighted source mixing in fixed-size token blocks, using only DataFrame functions.

Each source's documents are concatenated in pseudo-random order and split into blocks. The source's token
target determines how many blocks are sampled from it. Each draw is assigned to a random output shard, so
per-shard source counts are multinomial while the totals stay exact. A shard's slots are then mapped to block
indices through a pseudo-random permutation that differs for each source and epoch.

Planning uses only token counts. Texts are joined in last, and only on request.
Tokens are words delimited by ASCII whitespace.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardflow.functions.barrier import with_pushdown_barrier
from wardflow.llm.frames import document_key, materialize
from wardflow.llm.words import WORD_PATTERN
from wardflow.operators.skew import lookup_join
from wardflow.session import SHUFFLE_PARTITIONS

BLOCK_TOKENS = 1024
BLOCKS_PER_SHARD = 1024

_DOCUMENTS_PER_SLICE = 100_000
_SWAP_ROUNDS = 32


@dataclass(frozen=True)
class Mixture:
    """A mixing plan. The ``pool`` join key wraps the source in a struct to make joins null-safe.

    ``sources`` has ``source_size`` and ``target``. ``documents`` has each input row's ``document`` key,
    ``size`` and ``start`` offset within its source. ``pieces`` has one row per document in each output block:
    ``shard``, ``slot``, ``epoch``, ``position`` in the block, ``first_token`` in the document and ``n_tokens``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, tokens ``taken`` and ``source`` per input row."""
        sampled_tokens = self.pieces.groupBy("row").agg(
            F.sum("n_tokens").alias("taken")
        )
        doc_usage = lookup_join(
            self.documents.join(sampled_tokens, "row", "left"), self.sources, ["pool"]
        )
        return doc_usage.selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "pool.source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their ``doc_id``, ``source`` and ``text``, partitioned by shard and sorted within it."""
        piece_cols = ["shard", "slot", "position", "epoch", "first_token", "n_tokens"]
        pieces_by_doc = self.pieces.groupBy("row", "document", "pool").agg(
            F.collect_list(F.struct(*piece_cols)).alias("pieces")
        )
        texts = docs.select(document_key().alias("document"), "text").dropDuplicates(
            ["document"]
        )
        tokens = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("tokens")
        tokenized = pieces_by_doc.join(texts, "document").select(
            "document.doc_id", "pool.source", tokens, "pieces"
        )
        text_expr = "array_join(slice(tokens, first_token + 1, n_tokens), ' ') AS text"
        piece_texts = tokenized.select("*", F.inline("pieces")).selectExpr(
            *piece_cols, "doc_id", "source", text_expr
        )
        return piece_texts.repartition("shard").sortWithinPartitions(
            "shard", "slot", "position"
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .select("source", weights[source_index % len(cycle)].alias("weight"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = BLOCK_TOKENS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the corpus token count, allocated by ``weight`` per ``source``.

    No source or document is used more than ``max_epochs`` times; any shortfall is redistributed among the
    other sources by weight. Each source meets its target to the nearest token because its last sampled block
    is truncated. The last block of an epoch may also be partial. The result is deterministic for a given seed,
    regardless of partitioning.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null and empty
    texts have size 0, and long texts span multiple blocks. Duplicate rows and rows with null or duplicate ids
    count as separate documents. Other columns are ignored. Empty input produces an empty mixture.
    """
    token_count = F.coalesce(
        F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            _source_join_key(),
            document_key().alias("document"),
            token_count.alias("size"),
        )
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
    )
    documents = materialize(
        _with_start_offsets(doc_sizes, seed).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    slots = _assign_blocks_to_slots(sources, block_tokens, blocks_per_shard, seed)
    pieces = (
        slots.join(_split_into_blocks(documents, block_tokens), ["pool", "block"])
        .where("position < wanted")
        .withColumn("n_tokens", F.expr("least(n_tokens, wanted - position)"))
    )
    return Mixture(sources, documents, pieces.drop("wanted"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudo-random permutation of ``0 .. size - 1`` without a lookup table.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, CRYPTO 2012.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _source_join_key() -> Column:
    return F.struct("source").alias("pool")


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, since Spark would otherwise process such a small input in a single task."""
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(col_name)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute token targets by closed-form water-filling over one row per source.

    Sources saturate in order of capacity per unit weight. For each source, assuming all earlier ones are
    saturated gives a lower bound on tokens per unit weight. The largest of these bounds is the water level.
    """
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    totals = (
        doc_sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "pool", "left")
    )
    totals = totals.withColumn(
        "capacity", F.expr(f"nvl2(weight, {max_epochs} * source_size, NULL)")
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(F.col("capacity") / F.col("weight"), "pool")
    remaining_budget = budget_share * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("capacity", saturation_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", saturation_window
    )
    level_bounds = totals.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    target = F.least(
        F.max("level").over(global_window) * F.col("weight"),
        F.col("capacity").cast("double"),
    )
    return level_bounds.select(
        "pool", "source_size", F.coalesce(target, F.lit(0.0)).alias("target")
    )


def _with_start_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's token offset within its source, without moving a whole source to one task.

    Documents are ordered by a hash whose leading bits split each source into slices. Running sums are computed
    per slice, then offset by the total size of the preceding slices. The result is independent of the slice count.
    """
    num_partitions = int(doc_sizes.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    slice_bits = max(
        4 * num_partitions, doc_sizes.count() // _DOCUMENTS_PER_SLICE
    ).bit_length()
    sort_key = F.xxhash64(F.lit(seed), "document")
    sliced = doc_sizes.withColumns(
        {"turn": sort_key, "slice": F.shiftright(sort_key, 64 - slice_bits)}
    )
    slice_totals = sliced.groupBy("pool", "slice").agg(F.sum("size").alias("size"))
    slice_offset = _exclusive_running_sum(
        "size", Window.partitionBy("pool").orderBy("slice")
    )
    local_offset = _exclusive_running_sum(
        "size", Window.partitionBy("pool", "slice").orderBy("turn", "document")
    )
    with_offsets = sliced.join(
        slice_totals.select("pool", "slice", slice_offset.alias("shift")),
        ["pool", "slice"],
    )
    return with_offsets.select(
        "pool", "document", "size", (F.col("shift") + local_offset).alias("start")
    )


def _split_into_blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    blocks_expr = f"explode(sequence(start div {block_tokens}, (start + size - 1) div {block_tokens})) AS block"
    piece_start = f"greatest(start, block * {block_tokens})"
    piece_end = f"least(start + size, (block + 1) * {block_tokens})"
    return (
        documents.where("size > 0")
        .selectExpr("*", blocks_expr)
        .selectExpr(
            "pool",
            "block",
            "row",
            "document",
            f"{piece_start} % {block_tokens} AS position",
            f"{piece_start} - start AS first_token",
            f"{piece_end} - {piece_start} AS n_tokens",
        )
    )


def _assign_blocks_to_slots(
    sources: DataFrame, block_tokens: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Return each output block's ``shard``, ``slot``, ``epoch``, source ``block`` and remaining token quota (``wanted``)."""
    quotas = sources.selectExpr(
        "pool",
        "source_size",
        "bigint(round(target)) AS quota",
        f"source_size div {block_tokens} AS full_blocks",
        f"(source_size + {block_tokens - 1}) div {block_tokens} AS blocks",
    ).where("quota > 0")
    num_draws = f"quota div source_size * blocks + (quota % source_size + {block_tokens - 1}) div {block_tokens}"
    shard_counts = _draw_shard_counts(
        quotas.selectExpr("pool", f"{num_draws} AS draws"), blocks_per_shard, seed
    )

    # Each shard resumes where the previous one stopped in the source's sequence of per-epoch permutations.
    cursors = shard_counts.withColumn(
        "first",
        _exclusive_running_sum("count", Window.partitionBy("pool").orderBy("shard")),
    )
    reads = _repartition_for_explode(cursors, "shard").selectExpr(
        "*", "explode(sequence(first, first + count - 1)) AS cursor"
    )
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "pool", "cursor", "shard"), "pool"
    )
    slots = lookup_join(
        reads.withColumn("slot", F.row_number().over(slot_window) - 1), quotas, ["pool"]
    )
    slots = slots.selectExpr(
        "*", "cursor div blocks AS epoch", "cursor % blocks AS step"
    )
    slots = with_pushdown_barrier(
        slots.withColumn("key", F.xxhash64(F.lit(seed), "pool", "epoch")), "key"
    )

    # A partial block stays last in its epoch, so the tokens consumed before a draw can be derived from its index.
    permuted_index = permute_index(F.col("step"), F.col("full_blocks"), F.col("key"))
    block = F.when(F.expr("step < full_blocks"), permuted_index).otherwise(
        F.col("step")
    )
    remaining_quota = F.expr(f"quota - epoch * source_size - step * {block_tokens}")
    assignments = slots.select(
        "shard",
        "slot",
        "pool",
        "epoch",
        block.alias("block"),
        remaining_quota.alias("wanted"),
    )
    return with_pushdown_barrier(assignments, "block")


def _draw_shard_counts(
    draw_counts: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Sample the block count per source and shard. Draws are batched to distribute large sources across tasks."""
    num_shards = (
        1 + (draw_counts.agg(F.sum("draws")).first()[0] or 0) // blocks_per_shard
    )
    batches = draw_counts.selectExpr(
        "*", f"explode(sequence(0, draws - 1, {blocks_per_shard})) AS first"
    )
    partitioned = _repartition_for_explode(batches, "pool", "first")
    draws = partitioned.selectExpr(
        "pool",
        f"explode(sequence(first, least(first + {blocks_per_shard}, draws) - 1)) AS draw",
    )
    return draws.groupBy(
        "pool",
        F.pmod(F.xxhash64(F.lit(seed), "pool", "draw"), F.lit(num_shards)).alias(
            "shard"
        ),
    ).count()
