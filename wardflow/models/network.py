"""Patient flow analysis and peer clustering for the network's facilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.kmeans import kmeans
from wardflow.operators.ordered import OrderedGroups, nearest_non_null
from wardflow.operators.pagerank import pagerank
from wardflow.operators.records import filter_valid_rows
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage


def count_patient_transitions(visits: DataFrame) -> DataFrame:
    """Count transitions between a patient's consecutive visits as edges (``origin``, ``target``, ``weight``).

    First visits and consecutive visits to the same facility produce a self-loop with weight 0.
    """
    order_cols = ["entered_at", "visit_no", "facility_id"]
    df = filter_valid_rows(visits, "patient_id", "facility_id", "entered_at").select(
        "patient_id", *order_cols
    )
    ordered = OrderedGroups.of(df, ["patient_id"], order_cols, copies_matter=False)
    return (
        ordered.before(previous=nearest_non_null(F.col("facility_id")))
        .rows.selectExpr(
            "coalesce(previous, facility_id) AS origin", "facility_id AS target"
        )
        .groupBy("origin", "target")
        .agg(F.expr("count_if(origin != target) AS weight"))
    )


def rank_facilities_by_flow(visits: DataFrame) -> DataFrame:
    """Compute each facility's inbound and outbound transition counts and its PageRank in the transition graph."""
    edges = checkpoint_to_storage(count_patient_transitions(visits))
    flows = edges.selectExpr(
        "stack(2, target, weight, 0L, origin, 0L, weight) AS (node, arriving, leaving)"
    )
    totals = flows.groupBy("node").agg(
        F.sum("arriving").alias("moves_in"), F.sum("leaving").alias("moves_out")
    )
    return totals.join(pagerank(edges), "node").withColumnRenamed("node", "facility_id")


def build_hourly_profiles(visits: DataFrame) -> DataFrame:
    """Compute each facility's visit count, peak hour and ``profile`` (its share of visits in each of 24 hours)."""
    grouped = filter_valid_rows(visits, "facility_id", "entered_at").groupBy(
        "facility_id", F.hour("entered_at").alias("hour")
    )
    hourly_sums_sql = ", ".join(
        f"sum(if(hour = {hour}, visits, 0))" for hour in range(24)
    )
    facility_counts = (
        grouped.agg(F.count("*").alias("visits"))
        .groupBy("facility_id")
        .agg(
            F.sum("visits").alias("visit_count"),
            F.expr(f"array({hourly_sums_sql}) AS by_hour"),
        )
    )
    return facility_counts.selectExpr(
        "facility_id",
        "visit_count",
        "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
        "transform(by_hour, visits -> visits / visit_count) AS profile",
    )


def cluster_peer_facilities(visits: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means on the output of ``build_hourly_profiles``.

    Peer groups are numbered from 1, ordered by their lowest facility ID.
    """
    clustered = kmeans(
        checkpoint_to_storage(build_hourly_profiles(visits)), "profile", n_clusters
    )
    min_facility_ids = dict(
        clustered.groupBy("cluster").agg(F.min("facility_id")).collect()
    )
    sorted_clusters = F.lit(sorted(min_facility_ids, key=min_facility_ids.get)).cast(
        "array<int>"
    )
    peer_group = F.array_position(sorted_clusters, F.col("cluster")).cast("int")
    return clustered.select(
        "facility_id",
        "visit_count",
        "peak_hour",
        peer_group.alias("peer_group"),
        "distance",
    )


def facility_flow_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank facilities by PageRank over patient transitions between facilities."""
    return rank_facilities_by_flow(read_source(spark, source, "visits"))


def facility_peer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group facilities with similar hourly visit patterns for peer comparison."""
    return cluster_peer_facilities(read_source(spark, source, "visits"))
