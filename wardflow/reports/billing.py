"""Billing reports built from payment receipts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.numbers import money_sum, divide_and_round
from wardflow.functions.times import days_in_month, interval_literal, month_start
from wardflow.metrics.billing import filter_paid_receipts
from wardflow.metrics.shared import join_code_names
from wardflow.operators.ordered import OrderedGroups, nearest_non_null
from wardflow.operators.records import get_latest_versions
from wardflow.operators.skew import Skew
from wardflow.sources.catalog import Source, read_source


def _with_month(receipts: DataFrame) -> DataFrame:
    return receipts.withColumn("month_start", month_start("paid_at"))


def compute_monthly_averages(
    payments: DataFrame, payment_modes: DataFrame
) -> DataFrame:
    """Compute monthly billing per facility and payment mode, with the daily average and its month-over-month change."""
    receipts = _with_month(filter_paid_receipts(payments, "facility_id", "paid_at"))
    totals_by_mode_id = receipts.groupBy("facility_id", "month_start", "mode_id").agg(
        F.sum("amount").alias("amount")
    )
    monthly_df = (
        join_code_names(totals_by_mode_id, payment_modes, "mode_id")
        .groupBy("facility_id", "month_start", F.col("mode_name").alias("payment_mode"))
        .agg(money_sum("amount").alias("total_bill"))
        .withColumn(
            "avg_bill",
            divide_and_round(F.col("total_bill"), days_in_month("month_start")),
        )
    )
    window = Window.partitionBy("facility_id", "payment_mode").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return monthly_df.withColumn(
        "avg_change",
        F.when(is_consecutive, F.col("avg_bill") - F.lag("avg_bill").over(window)),
    )


def compute_subtotals(payments: DataFrame) -> DataFrame:
    """Cube billing totals by facility, month and payment mode. ``level`` is the ``grouping_id`` bitmask.

    Receipts are pre-aggregated so that only the finest-grain totals are expanded into the eight grouping sets.
    """
    dimensions = ["facility_id", "month_start", "mode_id"]
    base_totals = (
        _with_month(filter_paid_receipts(payments))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("receipts"),
            F.sum("amount").alias("total"),
            F.expr("sum(least(amount, 0)) AS refunds"),
        )
    )
    cube_df = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("receipts").alias("receipt_count"),
        money_sum("total").alias("total_bill"),
        money_sum("refunds").alias("refund_total"),
    )
    return cube_df.select(
        "level", *dimensions, "receipt_count", "total_bill", "refund_total"
    )


def find_duplicate_charges(
    payments: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find receipts with the same patient, facility, mode and amount as one paid up to ``max_gap`` earlier.

    Only the latest version of each receipt is considered.
    """
    key_cols = ["patient_id", "facility_id", "mode_id", "amount"]

    def select_charges(df: DataFrame) -> DataFrame:
        return (
            filter_paid_receipts(df, *key_cols, "paid_at")
            .where("amount > 0")
            .select(*key_cols, "paid_at", "receipt_no")
        )

    latest_df = select_charges(get_latest_versions(payments, "receipt_no"))
    skew = Skew.measure(select_charges(payments), key_cols)
    ordered_groups = OrderedGroups.of(
        latest_df, key_cols, ["paid_at", "receipt_no"], skew
    )
    return (
        ordered_groups.before(
            previous_receipt_no=nearest_non_null(F.col("receipt_no")),
            previous_at=nearest_non_null(F.col("paid_at")),
        )
        .rows.where(
            F.col("paid_at") - interval_literal(max_gap) <= F.col("previous_at")
        )
        .select(
            "receipt_no",
            "previous_receipt_no",
            "facility_id",
            "patient_id",
            "paid_at",
            "amount",
        )
    )


def sample_receipts_for_audit(payments: DataFrame, sample_size: int = 20) -> DataFrame:
    """Select the ``sample_size`` receipts per facility and month whose numbers have the lowest SHA-256 hashes."""
    strata_cols = ["facility_id", "month_start"]
    population = (
        _with_month(filter_paid_receipts(payments, "facility_id", "paid_at"))
        .select(*strata_cols, "receipt_no")
        .distinct()
    )
    # Spark applies the row_number limit in each task before the shuffle, so no task sorts an entire stratum.
    hash_window = Window.partitionBy(*strata_cols).orderBy(
        F.sha2(F.col("receipt_no").cast("string"), 256)
    )
    sample = population.withColumn("draw_no", F.row_number().over(hash_window)).where(
        F.col("draw_no") <= sample_size
    )
    stratum_sizes = population.groupBy(*strata_cols).agg(
        F.count("receipt_no").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return sample.join(stratum_sizes, strata_cols).select(
        *strata_cols, "draw_no", "receipt_no", "stratum_size", weight.alias("weight")
    )


def monthly_avg_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Report average billing per calendar day for each month and payment mode, with the month-over-month change."""
    return compute_monthly_averages(
        read_source(spark, source, "payments"),
        read_source(spark, source, "payment_modes"),
    )


def billing_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report billing subtotals for every combination of facility, month and payment mode, plus the grand total."""
    return compute_subtotals(read_source(spark, source, "payments"))


def double_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find receipts that charge a patient the same amount again within five minutes."""
    return find_duplicate_charges(read_source(spark, source, "payments"))


def receipt_audit_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return a deterministic receipt sample, stratified by facility and month, that auditors can verify manually."""
    return sample_receipts_for_audit(read_source(spark, source, "payments"))
