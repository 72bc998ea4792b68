"""Facility-level summary reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.numbers import parse_numeric_code
from wardflow.functions.times import day_of, month_start
from wardflow.metrics.billing import filter_paid_receipts
from wardflow.metrics.clinical import prescription_counts, stay_event_counts
from wardflow.metrics.exchange import count_daily_calls
from wardflow.metrics.visits import visit_counts
from wardflow.operators.records import (
    drop_incomplete_rows,
    union_by_name,
    filter_valid_rows,
)
from wardflow.scope import FULL_SCOPE, Scope
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table

SCORECARD = TableSpec(
    "facility_daily_scorecard",
    "facility_id bigint, day date, visit_count bigint, rx_count bigint, test_count bigint, "
    "admission_count bigint, discharge_count bigint, total_bill decimal(28,2), record_count bigint, "
    "token_count bigint",
    key=("facility_id", "day"),
    period="day",
)


def build_scorecard(
    visits: DataFrame,
    prescriptions: DataFrame,
    stays: DataFrame,
    payments: DataFrame,
    lab_orders: DataFrame,
    exchange_log: DataFrame,
) -> DataFrame:
    """Combine all measures into one row per facility and day, using a union instead of joins or lookups."""
    grouped_orders = filter_valid_rows(lab_orders).groupBy(
        "facility_id", day_of("entered_at")
    )
    grouped_receipts = filter_paid_receipts(payments, "amount").groupBy(
        "facility_id", day_of("paid_at")
    )
    call_counts = count_daily_calls(exchange_log)
    daily_totals = union_by_name(
        visit_counts(drop_incomplete_rows(visits, "patient_id")),
        prescription_counts(drop_incomplete_rows(prescriptions, "patient_id")),
        stay_event_counts(drop_incomplete_rows(stays, "admission_no")),
        grouped_orders.agg(F.count("*").alias("test_count")),
        grouped_receipts.agg(F.sum("amount").alias("total_bill")),
        call_counts.withColumn(
            "facility_id", parse_numeric_code("facility_id", 18).cast("bigint")
        ),
    )
    agg_exprs = (
        F.coalesce(F.sum(field.name), F.lit(0)).cast(field.dataType).alias(field.name)
        for field in SCORECARD.schema
        if field.name not in SCORECARD.key
    )
    return (
        drop_incomplete_rows(daily_totals, *SCORECARD.key)
        .groupBy(*SCORECARD.key)
        .agg(*agg_exprs)
    )


def rank_top_tests(
    lab_orders: DataFrame, lab_tests: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most requested valid tests per facility and month.

    The test lookup is deduplicated by ``test_code`` to prevent join fan-out.
    """
    test_lookup = (
        filter_valid_rows(lab_tests)
        .groupBy("test_code")
        .agg(F.min("test_name").alias("test_name"))
    )
    test_counts = (
        filter_valid_rows(lab_orders, "facility_id", "entered_at")
        .groupBy(
            "facility_id", month_start("entered_at").alias("month_start"), "test_code"
        )
        .agg(F.count("*").alias("test_count"))
    )
    month_window = Window.partitionBy("facility_id", "month_start")
    ranked_tests = test_counts.join(test_lookup, "test_code").select(
        "facility_id",
        "month_start",
        F.row_number()
        .over(month_window.orderBy(F.desc("test_count"), "test_code"))
        .alias("rank"),
        "test_code",
        "test_name",
        "test_count",
        (F.col("test_count") / F.sum("test_count").over(month_window)).alias("share"),
    )
    return ranked_tests.where(F.col("rank") <= top_n)


def facility_daily_scorecard(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Write a wide table of all daily metrics per facility, filling missing metrics with zero."""
    table_names = (
        "visits",
        "prescriptions",
        "stays",
        "payments",
        "lab_orders",
        "exchange_log",
    )
    scorecard = build_scorecard(
        *(read_source(spark, source, name, scope) for name in table_names)
    )
    table = Table(spark, resolve_output_folder(spark, output), SCORECARD)
    table.replace(scope.select(scorecard, "day"), scope)
    return table.read(scope)


def monthly_top_lab_tests(spark: SparkSession, source: Source) -> DataFrame:
    """List each facility's ten most requested laboratory tests per month, with their share of demand."""
    return rank_top_tests(
        read_source(spark, source, "lab_orders"),
        read_source(spark, source, "lab_tests"),
    )
