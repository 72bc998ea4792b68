"""Billing metrics. Receipts are not deduplicated: duplicate rows and all versions of a receipt are counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numbers import money_sum, divide_and_round
from wardflow.functions.times import day_of, days_in_month
from wardflow.metrics.shared import join_code_names, with_period_row_count
from wardflow.operators.records import filter_valid_rows
from wardflow.scope import FULL_SCOPE, Scope

PAID = 1


def filter_paid_receipts(payments: DataFrame, *required_cols: str) -> DataFrame:
    """Return valid, paid receipts with no nulls in ``required_cols``."""
    return filter_valid_rows(payments, *required_cols).where(f"payment_status = {PAID}")


def billing_totals(
    payments: DataFrame, payment_modes: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Sum paid amounts per facility, day and payment mode. Modes that share a name are merged."""
    receipts = filter_paid_receipts(
        scope.select(payments, "paid_at"), "facility_id", "paid_at"
    )
    mode_totals = receipts.groupBy("facility_id", day_of("paid_at"), "mode_id").agg(
        F.sum("amount").alias("amount")
    )
    return (
        join_code_names(mode_totals, payment_modes, "mode_id")
        .groupBy("facility_id", "day", F.col("mode_name").alias("payment_mode"))
        .agg(money_sum("amount").alias("total_bill"))
    )


def prorated_totals(
    payments: DataFrame,
    payment_modes: DataFrame,
    scope: Scope = FULL_SCOPE,
    half_even: bool = False,
) -> DataFrame:
    """Divide each daily billing total by the number of days in the month of its load date (the next day)."""
    average = divide_and_round(
        F.col("total_bill"), days_in_month(F.date_add("day", 1)), half_even
    )
    prorated = billing_totals(payments, payment_modes, scope).select(
        "facility_id",
        "day",
        "payment_mode",
        average.alias("avg_bill"),
        F.year("day").alias("year"),
        F.month("day").alias("month"),
    )
    return with_period_row_count(prorated)
