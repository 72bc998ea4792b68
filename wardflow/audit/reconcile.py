"""Reconcile the live source tables against the data loaded from them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.audit.tries import MISMATCH_MESSAGE, SUCCEEDED
from wardflow.functions.times import day_of, local_day
from wardflow.operators.records import (
    arrived_same_day,
    union_by_name,
    filter_valid_rows,
    version_struct,
    with_cancelled_flag,
)
from wardflow.session import run_concurrently
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage, resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table

_RECOUNT_COLUMNS = "source_table string, facility_id bigint, day date, source_row bigint, destination_row bigint"

RECOUNT_LEDGER = TableSpec(
    "recount_ledger", f"{_RECOUNT_COLUMNS}, matched boolean", period="day"
)
RECOUNT_FAILURES = TableSpec(
    "recount_failures", f"{_RECOUNT_COLUMNS}, error_message string", period="day"
)
TOTAL_ALERTS = TableSpec(
    "total_alerts",
    "day date, left_total bigint, right_total bigint, subject string, body string",
)

# Maps each reconciled table to its (record key column, event time column).
_RECOUNT_TABLES = {
    "visits": ("visit_no", "entered_at"),
    "prescriptions": ("rx_no", "entered_at"),
    "payments": ("receipt_no", "paid_at"),
}
_RECEIPT_VALUE_COLUMNS = (
    "patient_id",
    "facility_id",
    "paid_at",
    "amount",
    "mode_id",
    "payment_status",
)


class CountMismatchError(RuntimeError):
    """Raised when the destination row count differs from the source row count."""

    def __init__(self, name: str, source_row: int, destination_row: int):
        super().__init__(
            f"{name} does not match its source: {source_row} rows sent, {destination_row} stored"
        )


def compare_counts(
    source_df: DataFrame, destination_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare source and destination row counts grouped by ``keys``, counting a missing side as 0."""
    combined = union_by_name(
        source_df.selectExpr(*keys, "true AS in_source"),
        destination_df.selectExpr(*keys, "false AS in_source"),
    )
    counts = combined.groupBy(*keys).agg(
        F.expr("count_if(in_source) AS source_row"),
        F.expr("count_if(NOT in_source) AS destination_row"),
    )
    return counts.withColumn("matched", F.expr("source_row = destination_row"))


def reconcile_midnight_counts(
    df: DataFrame, key_column: str, time_column: str
) -> DataFrame:
    """Compare a fact table's current valid row counts with those at the midnight load, per facility and day.

    Late-arriving rows count only on the source side, and records cancelled after the load count only on
    the destination side.
    """
    valid_df = filter_valid_rows(df, "facility_id", time_column).select(
        key_column,
        "facility_id",
        day_of(time_column),
        arrived_same_day(time_column).alias("seen"),
    )
    counts = (
        with_cancelled_flag(valid_df, df, key_column)
        .groupBy("facility_id", "day")
        .agg(
            F.expr("count_if(NOT cancelled) AS source_row"),
            F.expr("count_if(seen) AS destination_row"),
        )
    )
    return counts.where("source_row + destination_row > 0").selectExpr(
        "*", "source_row = destination_row AS matched"
    )


def diff_receipts(payments: DataFrame) -> DataFrame:
    """Return the receipts that are missing, extra or changed in the midnight loads relative to the source."""

    def null_if_invalid(version: Column) -> Column:
        return F.when(version["is_valid"] == 1, version)

    receipt_version = version_struct(payments, "receipt_no")
    latest_versions = payments.groupBy("receipt_no").agg(
        null_if_invalid(F.max(receipt_version)).alias("source"),
        null_if_invalid(
            F.max(F.when(arrived_same_day("paid_at"), receipt_version))
        ).alias("loaded"),
    )
    changes = (
        F.expr(f"if(source.{name} <=> loaded.{name}, NULL, '{name}')")
        for name in _RECEIPT_VALUE_COLUMNS
    )
    changed_columns = F.concat_ws(",", *changes)
    difference = (
        F.when(F.expr("source IS NOT NULL AND loaded IS NULL"), "missing")
        .when(F.expr("source IS NULL AND loaded IS NOT NULL"), "extra")
        .when(changed_columns != "", "changed")
    )
    return (
        latest_versions.withColumn("difference", difference)
        .where("difference IS NOT NULL")
        .select(
            "receipt_no",
            "difference",
            F.when(F.col("difference") == "changed", changed_columns).alias(
                "changed_columns"
            ),
            F.col("source.amount").alias("source_amount"),
            F.col("loaded.amount").alias("loaded_amount"),
        )
    )


def compare_daily_totals(task_runs: DataFrame, visits: DataFrame) -> DataFrame:
    """Compare successful task attempts per local day with the overall count of valid visits with a patient ID."""
    visit_total = filter_valid_rows(visits, "patient_id").count()
    return (
        task_runs.groupBy(local_day("execution_date").alias("day"))
        .agg(F.expr(f"count_if({SUCCEEDED}) AS left_total"))
        .withColumn("right_total", F.lit(visit_total).cast("bigint"))
        .withColumn("matched", F.expr("left_total = right_total"))
    )


def reconcile_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reconcile visit, prescription and payment counts against the midnight loads, and log each mismatch."""

    def reconcile_table(name: str) -> DataFrame:
        counts = reconcile_midnight_counts(
            read_source(spark, source, name), *_RECOUNT_TABLES[name]
        )
        return counts.withColumn("source_table", F.lit(name))

    output = resolve_output_folder(spark, output)
    ledger = Table(spark, output, RECOUNT_LEDGER)
    ledger.replace(
        union_by_name(
            *run_concurrently(
                spark, *(partial(reconcile_table, name) for name in _RECOUNT_TABLES)
            )
        )
    )
    mismatches = (
        ledger.read()
        .where("NOT matched")
        .withColumn("error_message", F.lit(MISMATCH_MESSAGE))
    )
    Table(spark, output, RECOUNT_FAILURES).replace(mismatches)
    return ledger.read()


def reconcile_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Report the receipt-level differences that explain a billing mismatch."""
    return diff_receipts(read_source(spark, source, "payments"))


def compare_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compare each day's logged successes with the total number of valid visits, and alert on mismatches."""
    task_runs = read_source(spark, source, "task_runs")
    visits = read_source(spark, source, "visits")
    totals = checkpoint_to_storage(compare_daily_totals(task_runs, visits))
    alert_columns = {
        "subject": F.format_string(
            "Alert: Totals differ on %s", F.col("day").cast("string")
        ),
        "body": F.format_string(
            "%d task successes against %d valid visits.", "left_total", "right_total"
        ),
    }
    outbox = Table(spark, resolve_output_folder(spark, output), TOTAL_ALERTS)
    outbox.replace(totals.where("NOT matched").withColumns(alert_columns))
    return totals
