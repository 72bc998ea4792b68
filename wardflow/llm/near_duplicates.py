"""Near-duplicate detection with a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree sorts the distinct texts by its own signature, and adjacent texts become a candidate pair if their
common prefix is long enough. The required depth adapts to the region (LSH bucket): the larger the region, the
more digits must match. Candidates are verified against their full shingle sets.

Comparing only neighbours could miss a link within a region, so regions that still span several connected
components are resolved by exact comparison, without materializing pairs. Two similar texts are therefore linked
whenever they share a region in any tree. With the default 32 trees, the false negative rate is 1 in 200,000 at
a similarity of exactly 0.75, and 1 in 20 million at 0.8.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardflow.llm.frames import (
    group_for_cogroup,
    document_key,
    materialize,
    with_text_columns,
)
from wardflow.llm.shingles import (
    TAIL_DIGITS,
    shingle_column,
    signature_columns,
    find_similar_component_pairs,
)
from wardflow.operators.components import connected_components
from wardflow.operators.skew import Skew, lookup_join

JACCARD_THRESHOLD = 0.75
SHINGLE_WORDS = 5
NUM_TREES = 32
SHINGLES_PER_TILE = 500_000

_SPARSE_REGION = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    trees: int = NUM_TREES,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Group documents linked, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Shingles are n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter text forms a single shingle.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the group)
    and ``kept`` (whether the row has that id).

    Null and empty texts never match, and long texts are not truncated. Identical rows are treated as exact
    duplicates. ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    Empty input produces empty output.
    """
    return _group_documents(
        docs, threshold, shingle_words, trees, shingles_per_tile
    ).drop("text_hash", "group")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep one row with the lowest id per group from ``find_near_duplicate_groups``, preserving all columns."""
    groups = _group_documents(
        docs, threshold, SHINGLE_WORDS, NUM_TREES, SHINGLES_PER_TILE
    )
    retained_keys = (
        groups.where("kept")
        .groupBy("group")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("document"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    return (
        keyed_docs.join(retained_keys, "document", "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def _group_documents(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    trees: int,
    shingles_per_tile: int,
) -> DataFrame:
    """Return the public output columns, plus a ``text_hash`` and ``group`` id to disambiguate duplicate document ids."""
    min_similarity = Fraction(threshold).limit_denominator(1000)
    texts = docs.select(document_key().alias("document"), "text")
    with_signatures = with_text_columns(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256))),
        partial(signature_columns, shingle_words=shingle_words, trees=trees),
        "n_shingles bigint, regions array<bigint>, tails array<int>",
    )
    signatures = materialize(
        with_signatures.drop("text").withColumn("node", F.monotonically_increasing_id())
    )
    # Represent all exact duplicates of a text with a single node.
    representatives = materialize(
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"))
    )
    members = materialize(_sort_trees(signatures, representatives))
    skew = Skew.measure(members, ["region"])

    candidate_docs = materialize(
        signatures.join(members.select("node").distinct(), "node").select(
            "node", "document"
        )
    )
    candidate_texts = (
        lookup_join(texts, candidate_docs, ["document"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    compute_shingles = partial(shingle_column, shingle_words=shingle_words)
    shingled = with_text_columns(
        candidate_texts, compute_shingles, "shingles array<bigint>"
    )
    shingle_sets = materialize(shingled.drop("text"))

    components = connected_components(
        _verify_candidate_pairs(
            materialize(_generate_candidate_pairs(members, skew)),
            shingle_sets,
            min_similarity,
        )
    )
    unresolved = _find_unresolved_members(
        members, components, shingle_sets, min_similarity, skew
    )
    if not unresolved.isEmpty():
        components = connected_components(
            components.union(
                _compare_exactly(
                    unresolved, shingle_sets, min_similarity, shingles_per_tile
                )
            )
        )
    return _label_documents(signatures, representatives, components)


def _sort_trees(signatures: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return nodes that share a region, each with its preceding ``neighbour``. Hot regions are salted before sorting."""
    region_exprs = ["node", "inline(arrays_zip(regions, tails)) AS (region, tail)"]
    skew = Skew.measure(signatures.selectExpr(*region_exprs), ["region"])
    forest = signatures.join(representatives, "node", "left_semi").selectExpr(
        *region_exprs
    )
    salted_window = Window.partitionBy(
        "region", F.when(skew.is_hot, F.pmod(F.hash("node"), F.lit(skew.pieces)))
    )
    ordered_window = salted_window.orderBy("tail", "node")
    return forest.select(
        "region",
        "node",
        skew.is_hot.alias("is_hot"),
        F.count("*")
        .over(
            ordered_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("size"),
        F.lag("node").over(ordered_window).alias("neighbour"),
        F.col("tail")
        .bitwiseXOR(F.lag("tail").over(ordered_window))
        .alias("difference"),
    ).where("size > 1 OR is_hot")


def _generate_candidate_pairs(members: DataFrame, skew: Skew) -> DataFrame:
    """Pair neighbours that match to their region's depth, and pair nodes in dense regions with the most central node.

    Edited copies may each be similar to their original but not to each other. The original appears in more
    dense regions than any copy, so centrality finds it with just one extra candidate per node.
    """
    extra_digits = f"int(least(ceil(log2(size / {_SPARSE_REGION})), {TAIL_DIGITS}))"
    prefix_matches = (
        f"shiftrightunsigned(difference, 8 * ({TAIL_DIGITS} - {extra_digits})) = 0"
    )
    neighbour_pairs = members.where(
        f"size <= {_SPARSE_REGION} OR {prefix_matches}"
    ).select("node", "neighbour")

    dense_members = members.where(f"size > {_SPARSE_REGION}")
    centrality = F.struct(
        F.count("*").over(Window.partitionBy("node")).alias("crowds"), F.col("node")
    )
    centres = (
        dense_members.withColumn("centre", centrality)
        .groupBy("region")
        .agg(F.max("centre").alias("centre"))
    )
    centre_pairs = (
        skew.join(dense_members, centres)
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("neighbour"))
    )
    pairs = neighbour_pairs.union(centre_pairs).where("node != neighbour")
    return pairs.selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS other"
    ).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    with_left_shingles = Skew.measure(candidates, ["node"]).join(
        candidates, shingle_sets
    )
    pairs = Skew.measure(candidates, ["other"]).join(
        with_left_shingles, shingle_sets.toDF("other", "other_shingles")
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    total_size = F.size("shingles") + F.size("other_shingles")
    numerator, denominator = min_similarity.as_integer_ratio()
    return pairs.where(
        overlap.cast("bigint") * (numerator + denominator)
        >= total_size.cast("bigint") * numerator
    ).select("node", "other")


def _filter_split_regions(members: DataFrame, skew: Skew) -> DataFrame:
    """Keep the members of regions that span multiple components, adding each region's ``first`` node."""
    regions = members.groupBy("region").agg(
        F.min("node").alias("first"),
        (F.min("component") < F.max("component")).alias("is_split"),
    )
    split_members = skew.join(
        members.select("region", "node", "component"), regions.where("is_split")
    )
    return materialize(split_members.drop("is_split"))


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    min_similarity: Fraction,
    skew: Skew,
) -> DataFrame:
    """Return the region memberships of nodes that may still match a node in another component.

    Most split regions are caused by a shared passage. Their nodes are pruned here in linear time, because too
    many of their shingles are exclusive to their own component.
    """
    unchecked = members.where("size > 2 OR is_hot").join(components, "node", "left")
    split_members = _filter_split_regions(
        unchecked.withColumn("component", F.coalesce("component", "node")), skew
    )
    candidate_sets = shingle_sets.join(
        split_members.select("node", "component").distinct(), "node"
    )
    nodes_by_shingle = (
        candidate_sets.select(
            "node", "component", F.explode("shingles").alias("shingle")
        )
        .groupBy("shingle")
        .agg(
            F.array(F.min("node"), F.max("node")).alias("nodes"),
            F.expr("min(component) = max(component) AS private"),
        )
    )
    # Each exclusive shingle is counted for at most two nodes. Undercounting is safe: it only prunes fewer nodes.
    exclusive_occurrences = nodes_by_shingle.where("private").select(
        F.explode(F.array_distinct("nodes")).alias("node")
    )
    exclusive_counts = exclusive_occurrences.groupBy("node").count()
    numerator, denominator = min_similarity.as_integer_ratio()
    sizes = shingle_sets.select("node", F.size("shingles").cast("bigint").alias("size"))
    pruned_nodes = exclusive_counts.join(sizes, "node").where(
        f"{denominator} * (size - count) < {numerator} * size"
    )
    return _filter_split_regions(
        materialize(split_members.join(pruned_nodes, "node", "left_anti")), skew
    )


def _compare_exactly(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    min_similarity: Fraction,
    shingles_per_tile: int,
) -> DataFrame:
    """Find edges between components by comparing full shingle sets in tiles of bounded size.

    Overlapping regions are merged into one cluster (``crowd``) to avoid comparing the same pair once per tree.
    The largest component in a cluster is not compared with itself.
    """
    clusters = connected_components(unresolved.select("node", "first")).toDF(
        "node", "crowd"
    )
    nodes = materialize(
        shingle_sets.join(
            unresolved.select("node", "component").distinct().join(clusters, "node"),
            "node",
        )
    )
    shingle_counts = nodes.groupBy("crowd", "component").agg(
        F.sum(F.size("shingles")).alias("volume")
    )
    grids = shingle_counts.groupBy("crowd").agg(
        F.max(F.struct("volume", "component"))["component"].alias("largest"),
        F.ceil((F.sum("volume") - F.max("volume")) / shingles_per_tile).alias("rows"),
        F.ceil(F.sum("volume") / shingles_per_tile).alias("columns"),
    )
    grid_nodes = lookup_join(nodes, materialize(grids), ["crowd"])

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        hash_expr = f"pmod(xxhash64(node), {hash_axis}s) AS {hash_axis}"
        replicate_expr = (
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}"
        )
        return group_for_cogroup(
            df.selectExpr("crowd", "component", "shingles", hash_expr, replicate_expr),
            "crowd",
            "row",
            "column",
        )

    probes = group_by_tile(grid_nodes.where("component != largest"), "row", "column")
    targets = group_by_tile(grid_nodes, "column", "row")
    return probes.cogroup(targets).applyInArrow(
        lambda left, right: find_similar_component_pairs(left, right, min_similarity),
        "node bigint, other bigint",
    )


def _label_documents(
    signatures: DataFrame, representatives: DataFrame, components: DataFrame
) -> DataFrame:
    digest_components = representatives.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component"
    )
    docs = signatures.select("document.*", "n_shingles", "digest", "node")
    min_doc_ids = (
        docs.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(digest_components, "digest")
    )
    labels = digest_components.join(
        min_doc_ids.groupBy("component").agg(F.min("doc_id").alias("lowest")),
        "component",
    )
    return (
        Skew.measure(docs, ["digest"])
        .join(docs, labels, "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(lowest, doc_id) AS component_id",
            "doc_id <=> coalesce(lowest, doc_id) AS kept",
            "text_hash",
            "coalesce(component, node) AS group",
        )
    )
