"""Approximate metrics from bounded-size sketches, used where exact results would shuffle the whole table."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import day_of, month_start
from wardflow.metrics.billing import filter_paid_receipts
from wardflow.operators.records import filter_valid_rows
from wardflow.operators.skew import Skew
from wardflow.scope import FULL_SCOPE, Scope
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table

PATIENT_SKETCHES = TableSpec(
    "patient_sketches",
    "facility_id bigint, day date, visit_count bigint, sketch binary",
    period="day",
)

# HyperLogLog with 2^14 registers has a standard error of 0.8% and takes at most 16 KB.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.07% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096
_MERGE_FAN_IN = 256
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_patient_sketches(visits: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of patient IDs per facility and day."""
    valid_visits = filter_valid_rows(
        scope.select(visits, "entered_at"), "patient_id", "facility_id", "entered_at"
    )
    return valid_visits.groupBy("facility_id", day_of("entered_at")).agg(
        F.count("*").alias("visit_count"),
        F.hll_sketch_agg("patient_id", _REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_patients(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per facility and month, per facility, per month and overall.

    Merges the daily sketches produced by ``build_patient_sketches``.
    """
    monthly_sketches = daily_sketches.groupBy(
        "facility_id", month_start("day").alias("month_start")
    ).agg(
        F.sum("visit_count").alias("visit_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    cube_df = monthly_sketches.cube("facility_id", "month_start").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'facility_month', 'facility', 'month', 'all') AS level"
        ),
        F.sum("visit_count").alias("visit_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
    )
    return cube_df.select(
        "level", "facility_id", "month_start", "visit_count", "patients"
    )


def estimate_receipt_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate receipt amount quantiles per facility and payment mode, along with the exact min and max.

    The sketch stores integer cents, so each estimate is exactly equal to an observed amount. Sketches are
    merged in two stages because a skewed group has one partial sketch from every scan task.
    """
    receipts = filter_paid_receipts(payments, "facility_id", "mode_id", "amount")
    salted_receipts = receipts.withColumn(
        "share", F.spark_partition_id() % _MERGE_FAN_IN
    )
    partial_sketches = salted_receipts.groupBy("facility_id", "mode_id", "share").agg(
        F.count("*").alias("receipt_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.kll_sketch_agg_bigint(
            F.expr("bigint(amount * 100)"), _QUANTILE_SKETCH_SIZE
        ).alias("cents"),
    )
    merged_sketches = partial_sketches.groupBy("facility_id", "mode_id").agg(
        F.sum("receipt_count").alias("receipt_count"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        F.kll_merge_agg_bigint("cents", _QUANTILE_SKETCH_SIZE).alias("cents"),
    )
    quantile_cols = (
        (F.kll_sketch_get_quantile_bigint("cents", F.lit(rank)) * Decimal("0.01"))
        .cast("decimal(18,2)")
        .alias(name)
        for name, rank in _QUANTILES.items()
    )
    return merged_sketches.select(
        "facility_id",
        "mode_id",
        "receipt_count",
        "min_amount",
        *quantile_cols,
        "max_amount"
    )


def find_heavy_hitter_ids(
    visits: DataFrame, threshold_divisor: int = 1000
) -> DataFrame:
    """Find patient IDs that account for more than ``1 / threshold_divisor`` of valid visits.

    The first pass counts rows per hash bucket, giving an upper bound on each ID's count. The second counts
    only the IDs in the few hot buckets, so the long tail of infrequent IDs is never shuffled.
    """
    valid_visits = filter_valid_rows(visits, "patient_id")
    skew = Skew.above_share(valid_visits, ["patient_id"], threshold_divisor)
    return (
        valid_visits.where(skew.is_hot)
        .groupBy("patient_id")
        .agg(F.count("*").alias("visit_estimate"))
        .withColumn("total_visits", F.lit(skew.total_rows).cast("bigint"))
        .where(F.col("visit_estimate") * threshold_divisor > skew.total_rows)
    )


def approx_distinct_patients(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Write daily patient sketches for the scope, then estimate distinct patients from all stored sketches."""
    sketch_table = Table(spark, resolve_output_folder(spark, output), PATIENT_SKETCHES)
    sketch_table.replace(
        build_patient_sketches(read_source(spark, source, "visits", scope), scope),
        scope,
    )
    return estimate_distinct_patients(sketch_table.read())


def approx_receipt_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 receipt amounts per facility and payment mode, robust to data-entry outliers."""
    return estimate_receipt_quantiles(read_source(spark, source, "payments"))


def approx_overused_patient_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Detect implausibly frequent patient IDs, such as placeholders shared by walk-in patients."""
    return find_heavy_hitter_ids(read_source(spark, source, "visits"))
