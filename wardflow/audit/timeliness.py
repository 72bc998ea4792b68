"""Timeliness reports: data arrival delays and SLA compliance of job runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.audit.quality import EVENT_TIME_EXPRS
from wardflow.audit.tries import CONFIRMED, RUN_KEY
from wardflow.functions.times import local_day, month_start, seconds_between
from wardflow.operators.records import union_by_name, filter_valid_rows
from wardflow.sources.catalog import Source, read_source


def compute_delay_distribution(df: DataFrame, time_column: str) -> DataFrame:
    """Count each source table's valid rows by the number of calendar days between ``time_column`` and arrival.

    ``share_arrived`` is the cumulative share of rows available to a load that runs that many days after the
    nightly load. Each window partition has at most one row per day of delay, which bounds its size.
    """
    days_late = F.expr(
        f"greatest(date_diff(to_date(arrived_at), to_date({time_column})), 0) AS days_late"
    )
    counts = (
        filter_valid_rows(df, time_column)
        .groupBy("source_table", days_late)
        .agg(F.count("*").alias("row_count"))
    )
    table_window = Window.partitionBy("source_table")
    cumulative_count = F.sum("row_count").over(table_window.orderBy("days_late"))
    return counts.withColumn(
        "share_arrived", cumulative_count / F.sum("row_count").over(table_window)
    )


def compute_sla_compliance(
    task_runs: DataFrame, sla: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Count on-time, late and unconfirmed runs per job and local month.

    A run is on time if its row count check first passes within ``sla`` of its execution date.
    """
    runs = task_runs.groupBy(*RUN_KEY).agg(
        F.expr(f"min(ended_at) FILTER (WHERE {CONFIRMED}) AS confirmed_at")
    )
    latency_seconds = seconds_between("execution_date", "confirmed_at")
    sla_seconds = int(sla.total_seconds())
    return runs.groupBy(
        "dag_id", month_start(local_day("execution_date")).alias("month_start")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(latency_seconds <= sla_seconds).alias("on_time_runs"),
        F.count_if(latency_seconds > sla_seconds).alias("late_runs"),
        F.count_if(latency_seconds.isNull()).alias("unconfirmed_runs"),
        (F.max(latency_seconds).cast("double") / 60).alias("longest_wait_minutes"),
    )


def arrival_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Report each fact table's arrival delays, to help size the lookback window for reloads."""
    fact_dfs = (
        read_source(spark, source, name).selectExpr(
            f"'{name}' AS source_table", f"{time_expr} AS at", "*"
        )
        for name, time_expr in EVENT_TIME_EXPRS.items()
    )
    return compute_delay_distribution(union_by_name(*fact_dfs), "at")


def run_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often each nightly job passed its row count check within the SLA."""
    return compute_sla_compliance(read_source(spark, source, "task_runs"))
