"""Test the generic operators against brute-force references on skewed data."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import components_of, stationary_distribution
from tests.support import from_arrow, sort_rows, collect_sorted_rows
from wardflow.operators.components import connected_components
from wardflow.operators.intervals import with_covering_span
from wardflow.operators.itemsets import find_frequent_itemsets
from wardflow.operators.kmeans import kmeans
from wardflow.operators.ordered import OrderedGroups, greatest, nearest_non_null, total
from wardflow.operators.pagerank import pagerank
from wardflow.operators.skew import MAX_BROADCAST_ROWS_SETTING, Skew, can_broadcast

pytestmark = pytest.mark.usefixtures("as_if_large")


def table(spark, rows, *columns):
    return from_arrow(spark, pa.table(dict(zip(columns, map(list, zip(*rows))))))


def test_skew_detection_flags_only_hot_keys(spark):
    df = spark.range(3_000).selectExpr("if(id < 1000, NULL, id) AS key")
    skew = Skew.measure(df, ["key"])
    assert (len(skew.hot_buckets), skew.total_rows) == (1, 3_000)
    assert 1_000 <= df.where(skew.is_hot).count() < 1_050
    assert Skew.measure(spark.range(3_000), ["id"]).hot_buckets == ()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300).selectExpr(
        "CASE WHEN id < 100 THEN 1 WHEN id < 200 THEN 2 WHEN id < 290 THEN id END AS k"
    )
    lookup_df = table(spark, [(1, "a"), (1, "b"), (250, "c"), (None, "d")], "k", "name")
    assert collect_sorted_rows(
        Skew.measure(df, ["k"]).join(df, lookup_df, how)
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


def test_can_broadcast_respects_row_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "10")
    assert can_broadcast(session.range(10))
    assert not can_broadcast(session.range(11))


def test_running_aggregates_over_sliced_key_match_brute_force(spark):
    rng = Random(1)
    keys = [rng.choice([0, None, rng.randrange(100)]) for _ in range(600)]
    rows = [
        (key, step, rng.randrange(100) if rng.random() < 0.1 else None)
        for step, key in enumerate(keys)
    ]
    expected = []
    for key, step, value in rows:
        preceding = [v for k, s, v in rows if k == key and s < step and v is not None]
        following = [v for k, s, v in rows if k == key and s > step and v is not None]
        before = (sum(preceding), preceding[-1]) if preceding else (None, None)
        after = (max(following), following[0]) if following else (None, None)
        expected.append((key, step, value, *before, *after))

    groups = OrderedGroups.of(
        table(spark, rows, "key", "step", "value"), ["key"], ["step"]
    )
    value = F.col("value")
    aggregated = groups.before(
        sum=total(value), previous=nearest_non_null(value)
    ).after(top=greatest(value), next=nearest_non_null(value))
    assert collect_sorted_rows(aggregated.rows) == sort_rows(expected)
    assert (
        max(size for _, size in groups.sliced.groupBy("_slice").count().collect())
        < len(rows) / 10
    )


def test_covering_span_picks_match_with_latest_start(spark):
    rng, origin = Random(2), datetime(2024, 1, 1)

    def random_timestamp():
        return origin + timedelta(
            microseconds=rng.randrange(-9, 10) * 10 ** rng.randrange(14)
        )

    spans = [
        (rng.choice([0, 0, 1, 2]), random_timestamp(), random_timestamp(), span_id)
        for span_id in range(150)
    ]
    spans.append((1, origin, None, 150))
    events = {(rng.randrange(4), random_timestamp()) for _ in range(500)}
    expected = []
    for key, ts in events:
        matches = [
            (start, span_id)
            for k, start, end, span_id in spans
            if k == key and start <= ts <= (end or ts)
        ]
        if matches:
            expected.append((key, ts, max(matches)[1]))

    events_df = table(spark, events, "key", "at")
    spans_df = table(spark, spans, "key", "start", "end", "span_id")
    assert collect_sorted_rows(
        with_covering_span(events_df, spans_df, Skew.measure(events_df, ["key"]))
    ) == sort_rows(expected)


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_handle_long_chains_and_hubs(spark, edges_per_task):
    rng = Random(3)
    chain = [(node, node + 1) for node in range(400)]
    hub = [(1_000, node) for node in range(1_001, 1_300)]
    random_edges = [
        (rng.randrange(-200, -100), rng.randrange(-100, 0)) for _ in range(80)
    ]
    edges = chain + hub + random_edges + chain[:5]

    labels_df = connected_components(
        table(spark, [*edges, (5_000, 5_000)], "a", "b"), edges_per_task
    )
    actual = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        sorted(nodes) for nodes in components_of(edges)
    )


def test_frequent_itemsets_of_up_to_fifteen_items_match_brute_force(spark):
    panel = list(range(-2, 13))
    baskets = [panel[::-1], [*panel, 20], [20, *panel[:4]], [21]]
    counts = Counter(
        s
        for items in baskets
        for size in range(1, 17)
        for s in combinations(sorted(items), size)
    )
    actual = find_frequent_itemsets(
        table(spark, [(items,) for items in baskets], "items"), needed=2
    ).collect()
    assert sorted((tuple(items), n) for items, n in actual) == sorted(
        pair for pair in counts.items() if pair[1] >= 2
    )


def test_pagerank_matches_stationary_distribution_with_cycles_and_dangling_nodes(spark):
    weights = {(1, 2): 3, (1, 3): 1, (2, 1): 1, (2, 4): 2, (3, 4): 5, (9, 9): 0}
    edges_df = table(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "origin",
        "target",
        "weight",
    )
    expected = stationary_distribution([1, 2, 3, 4, 9], weights, 0.85)
    assert dict(pagerank(edges_df, damping=0.85).collect()) == pytest.approx(
        expected, abs=1e-11
    )


def test_kmeans_converges_on_all_points_and_isolates_outlier(spark):
    points = np.random.default_rng(4).normal(size=(91, 2)) + np.repeat(
        [[0, 0], [9, 0], [0, 99]], [45, 45, 1], axis=0
    )
    clustered = kmeans(
        table(spark, [(point,) for point in points.tolist()], "xy"), "xy", 3
    ).toPandas()

    assert sorted(clustered.cluster.value_counts()) == [1, 45, 45]
    vectors = np.stack(clustered.xy)
    centroids = np.stack(
        [vectors[clustered.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert list(clustered.cluster) == list(distances.argmin(axis=1))
    assert list(clustered.distance) == pytest.approx(distances.min(axis=1))
