"""Current receipts and daily totals, updated incrementally from the payments feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import day_of, timestamp_literal, month_start
from wardflow.incremental.batches import iter_new_batches
from wardflow.metrics.billing import filter_paid_receipts
from wardflow.operators.records import union_by_name
from wardflow.scope import Scope
from wardflow.sources.catalog import SOURCE_TABLES, Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage, resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table

# Cancellations are kept as tombstones so that a late-arriving older version cannot restore the receipt.
CURRENT_RECEIPTS = TableSpec(
    "current_receipts",
    SOURCE_TABLES["payments"].columns,
    key=("receipt_no",),
    fold=(
        "max(struct(arrived_at, patient_id, facility_id, is_valid, paid_at, amount, mode_id, payment_status))",
    ),
    live="is_valid = 1",
)
RUNNING_TOTALS = TableSpec(
    "running_billing_totals",
    "facility_id bigint, day date, mode_id bigint, receipt_count bigint, total_bill decimal(28,2), "
    "previous_total decimal(28,2), change string, last_arrival timestamp_ntz",
    key=("facility_id", "day", "mode_id"),
    period="day",
)


def add_totals(stored: DataFrame, additions: DataFrame) -> DataFrame:
    """Add new totals to stored ones, recording the change type and previous value of each affected total."""
    combined = union_by_name(
        stored.withColumn("is_new", F.lit(False)),
        additions.withColumn("is_new", F.lit(True)),
    )
    return combined.groupBy(*RUNNING_TOTALS.key).agg(
        F.sum("receipt_count").alias("receipt_count"),
        F.sum("total_bill").alias("total_bill"),
        F.expr(
            "if(any(is_new), max(total_bill) FILTER (WHERE NOT is_new), max(previous_total)) AS previous_total"
        ),
        F.expr(
            "if(any(is_new), if(every(is_new), 'inserted', 'updated'), max(change)) AS change"
        ),
        F.max("last_arrival").alias("last_arrival"),
    )


def _aggregate_receipts(payments: DataFrame) -> DataFrame:
    receipts = filter_paid_receipts(payments, "facility_id", "mode_id", "paid_at")
    return receipts.groupBy("facility_id", day_of("paid_at"), "mode_id").agg(
        F.count("*").alias("receipt_count"),
        F.sum("amount").alias("total_bill"),
        F.max("arrived_at").alias("last_arrival"),
    )


def restate_late_billing(
    spark: SparkSession, source: Source, since: datetime, output: str | None = None
) -> DataFrame:
    """Store daily totals as of ``since``, merge in late-arriving payments and report which totals were restated.

    If the table is already loaded past ``since``, only unprocessed payments are merged. ``previous_total``
    is then a total's value before the last merge that changed it.
    """
    payments = read_source(spark, source, "payments")
    totals = Table(spark, resolve_output_folder(spark, output), RUNNING_TOTALS)
    is_late = F.col("arrived_at") >= timestamp_literal(since)
    for batch, position in iter_new_batches(
        totals, payments.drop("receipt_no", "patient_id"), "arrived_at", is_late
    ):
        totals.merge(
            checkpoint_to_storage(_aggregate_receipts(batch)), add_totals, position
        )
    is_unchanged = F.col("last_arrival") < timestamp_literal(since)
    restatement_columns = {
        "previous_total": F.when(is_unchanged, F.col("total_bill")).otherwise(
            F.col("previous_total")
        ),
        "change": F.when(is_unchanged, "kept").otherwise(F.col("change")),
    }
    return totals.read().withColumns(restatement_columns).drop("last_arrival")


def merge_receipt_corrections(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrived_from: date | None = None,
) -> DataFrame:
    """Maintain a table of current receipts by upserting corrected versions and deleting cancelled ones.

    Each arrival month is appended as change records, so the cost of a batch does not grow with the history.
    If ``arrived_from`` is set, earlier days are not scanned for new rows.
    """
    receipts = Table(spark, resolve_output_folder(spark, output), CURRENT_RECEIPTS)
    payments = Scope(arrived_from).select(
        read_source(spark, source, "payments"), "arrived_at"
    )
    for batch, position in iter_new_batches(
        receipts, payments, "arrived_at", month_start("arrived_at")
    ):
        receipts.append(batch, position)
    return receipts.read().drop("is_valid")
