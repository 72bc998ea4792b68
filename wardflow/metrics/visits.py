"""Outpatient visit metrics. These count rows with a non-null patient ID, not distinct patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions import times
from wardflow.functions.numbers import divide_and_round
from wardflow.metrics.shared import join_code_names, with_period_row_count
from wardflow.operators.records import drop_incomplete_rows, filter_valid_rows
from wardflow.scope import FULL_SCOPE, Scope


def visit_counts(visits: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Count valid visits per facility and day. Visits without a timestamp are grouped under a null day."""
    df = filter_valid_rows(scope.select(visits, "entered_at"), "facility_id")
    return df.groupBy("facility_id", times.day_of("entered_at")).agg(
        F.count("patient_id").alias("visit_count")
    )


def named_visit_counts(
    visits: DataFrame, facilities: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count valid visits per valid facility, day and facility name."""
    counts = visit_counts(drop_incomplete_rows(visits, "entered_at"), scope)
    return (
        join_code_names(counts, facilities, "facility_id")
        .groupBy("facility_id", "day", "facility_name")
        .agg(F.sum("visit_count").alias("visit_count"))
    )


def monthly_visit_averages(
    visits: DataFrame,
    scope: Scope = FULL_SCOPE,
    full_last_day: bool = False,
    half_even: bool = False,
) -> DataFrame:
    """Compute average daily visits per facility and month, using the network's established reporting rules.

    Sundays are excluded from the count but included in the denominator. Each month is cut off at the start of
    its last day unless ``full_last_day`` is set. ``run_stamp`` is local midnight at the end of the month.
    """
    df = filter_valid_rows(
        scope.whole_months().select(visits, "entered_at"), "facility_id", "entered_at"
    )
    df = df.where(~times.is_sunday("entered_at"))
    if not full_last_day:
        df = df.where(~times.after_last_midnight_of_month("entered_at"))
    monthly_counts = df.groupBy(
        "facility_id", times.month_start("entered_at").alias("month_start")
    ).agg(F.count("patient_id").alias("visit_count"))
    average = divide_and_round(
        F.col("visit_count"), times.days_in_month("month_start"), half_even
    )
    run_time = F.add_months("month_start", 1).cast("timestamp_ntz")
    return with_period_row_count(monthly_counts, "month_start").select(
        "facility_id",
        "month_start",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "visit_count",
        average.cast("int").alias("avg_visits"),
        "source_row_count",
        times.format_iso_timestamp(run_time, times.LOCAL_OFFSET_TEXT).alias(
            "run_stamp"
        ),
    )
