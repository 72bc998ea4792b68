"""Connected components by iterative graph contraction.

Each pass partitions the edges evenly across tasks, regardless of node degree. Every node is then
relabelled with the first node, in a pseudo-random order, that any task found it connected to. This preserves
the components and merges a constant fraction of the nodes, so even a long chain contracts in a
logarithmic number of passes, each cheaper than the last. The random order is from Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.skew import lookup_join
from wardflow.sources.scratch import checkpoint_to_storage

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of an undirected graph given as an edge list of two bigint columns.

    Returns ``node`` and ``component``, the ID of a representative node in the component. Nodes with only
    self-loops are excluded.
    """
    return _contract_graph(edges, edges_per_task, pass_number=0)


def _contract_graph(
    edges: DataFrame, edges_per_task: int, pass_number: int
) -> DataFrame:
    canonical_edges = edges.toDF("a", "b").selectExpr(
        "least(a, b) AS node", "greatest(a, b) AS neighbour"
    )
    distinct_edges = checkpoint_to_storage(
        canonical_edges.where("node != neighbour").distinct()
    )
    num_tasks = max(math.ceil(distinct_edges.count() / edges_per_task), 1)
    labels = checkpoint_to_storage(
        _relabel_nodes(
            distinct_edges.repartition(num_tasks, "node", "neighbour"), pass_number
        )
    )
    if num_tasks == 1:
        return labels
    half_relabelled = lookup_join(distinct_edges, labels, ["node"]).selectExpr(
        "neighbour AS node", "component AS renamed"
    )
    contracted_edges = lookup_join(half_relabelled, labels, ["node"]).select(
        "renamed", "component"
    )
    final_labels = _contract_graph(
        contracted_edges, edges_per_task, pass_number + 1
    ).toDF("component", "later_name")
    joined = lookup_join(labels, final_labels, ["component"], "left")
    return checkpoint_to_storage(
        joined.selectExpr("node", "coalesce(later_name, component) AS component")
    )


def _relabel_nodes(edges: DataFrame, pass_number: int) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        columns = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(batch_list).columns]
        )
        nodes, first_indices, inverse = np.unique(
            columns[:2].ravel(), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(columns[2:].ravel()[first_indices])
        nodes, (left, right) = nodes[priority_order], np.argsort(priority_order)[
            inverse
        ].reshape(2, -1)
        # Link each root to the lowest-indexed root of its adjacent trees, then apply path compression.
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    def priority_expr(name: str) -> str:
        return f"xxhash64({pass_number}, {name})"

    ranked = edges.selectExpr(
        "node",
        "neighbour",
        f"{priority_expr('node')} AS p",
        f"{priority_expr('neighbour')} AS q",
    )
    candidates = ranked.mapInArrow(union_find, "node bigint, root bigint")
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(root, {priority_expr('root')}) AS component")
    )
