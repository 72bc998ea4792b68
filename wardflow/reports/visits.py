"""Reports on the volume of outpatient visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import times
from wardflow.functions.numbers import divide_and_round
from wardflow.metrics.visits import visit_counts
from wardflow.operators.records import drop_incomplete_rows, filter_valid_rows
from wardflow.operators.series import fill_missing_days
from wardflow.scope import Scope
from wardflow.sources.catalog import Source, read_source


def compute_open_day_averages(visits: DataFrame) -> DataFrame:
    """Compute average visits per open day (Monday to Saturday) for each facility and full calendar month.

    ``last_day_visits`` counts the visits that the scheduled monthly average misses due to its early cut-off.
    """
    valid = filter_valid_rows(visits, "patient_id", "facility_id", "entered_at").where(
        ~times.is_sunday("entered_at")
    )
    monthly_counts = valid.groupBy(
        "facility_id", times.month_start("entered_at").alias("month_start")
    ).agg(
        F.count("*").alias("visit_count"),
        F.count_if(times.after_last_midnight_of_month("entered_at")).alias(
            "last_day_visits"
        ),
    )
    open_days = times.open_days_in_month("month_start")
    return monthly_counts.select(
        "facility_id",
        "month_start",
        "visit_count",
        open_days.alias("open_days"),
        divide_and_round(F.col("visit_count"), open_days)
        .cast("int")
        .alias("avg_visits"),
        "last_day_visits",
    )


def get_attended_days(visits: DataFrame, scope: Scope) -> DataFrame:
    """Return ``visit_count`` for each facility-day that has at least one visit with a non-null ``patient_id``."""
    return visit_counts(drop_incomplete_rows(visits, "patient_id", "entered_at"), scope)


def compute_trends(visits: DataFrame, scope: Scope) -> DataFrame:
    """Compute daily visits per facility with a 7-day moving average, week-over-week change and month-to-date total."""
    series = fill_missing_days(
        get_attended_days(visits, scope), "facility_id", *scope.bounds()
    )
    facility_window = Window.partitionBy("facility_id").orderBy("day")
    month_window = Window.partitionBy("facility_id", times.month_start("day")).orderBy(
        "day"
    )
    moving_avg = F.avg("visit_count").over(facility_window.rowsBetween(-6, 0))
    return series.withColumns(
        {
            "avg_7_days": F.when(F.row_number().over(facility_window) >= 7, moving_avg),
            "week_change": F.col("visit_count")
            - F.lag("visit_count", 7).over(facility_window),
            "month_to_date": F.sum("visit_count").over(month_window),
        }
    )


def detect_volume_anomalies(
    visits: DataFrame, scope: Scope, mad_multiplier: float = 4.0
) -> DataFrame:
    """Compare daily visit counts with the facility's median for that weekday, starting from its first visit.

    ``spread`` is the median absolute deviation (MAD). A day is flagged as a surge or a drop if it deviates
    from the median by more than ``mad_multiplier * max(spread, 1)``.
    """
    _, end = scope.bounds()
    series = fill_missing_days(
        get_attended_days(visits, scope), "facility_id", None, end
    )
    weekday_window = Window.partitionBy("facility_id", F.weekday("day"))
    deviation = F.col("visit_count") - F.col("usual_count")
    limit = F.greatest("spread", F.lit(1.0)) * mad_multiplier
    return (
        series.withColumn("usual_count", F.median("visit_count").over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .withColumn(
            "verdict",
            F.when(deviation > limit, "surge")
            .when(-deviation > limit, "drop")
            .otherwise("normal"),
        )
    )


def monthly_open_day_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Average each facility's monthly visits over its open days, including the full last day of the month."""
    return compute_open_day_averages(read_source(spark, source, "visits"))


def visit_trends(spark: SparkSession, source: Source, scope: Scope) -> DataFrame:
    """Report a gap-filled daily visit series per facility, with moving averages and running totals."""
    return compute_trends(read_source(spark, source, "visits", scope), scope)


def visit_volume_anomalies(
    spark: SparkSession, source: Source, scope: Scope
) -> DataFrame:
    """Flag drops and surges in a facility's daily visits, which row count reconciliation cannot detect."""
    return detect_volume_anomalies(read_source(spark, source, "visits", scope), scope)
