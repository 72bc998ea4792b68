"""Reliability reports for the nightly jobs: missed runs, failure streaks and per-task statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.audit.tries import CONFIRMED, RUN_KEY
from wardflow.functions.times import local_day, seconds_between
from wardflow.operators.ordered import OrderedGroups, nearest_non_null
from wardflow.operators.percentiles import percentile, with_group_positions
from wardflow.operators.skew import Skew
from wardflow.sources.catalog import Source, read_source


def find_run_gaps(task_runs: DataFrame) -> DataFrame:
    """Return the ranges of local days with no run between each job's first and last run."""
    run_days = task_runs.select(
        "dag_id", local_day("execution_date").alias("day")
    ).distinct()
    previous_day = F.lag("day").over(Window.partitionBy("dag_id").orderBy("day"))
    gaps = run_days.withColumn("previous", previous_day).selectExpr(
        "dag_id",
        "previous + 1 AS gap_start",
        "day - 1 AS gap_end",
        "date_diff(day, previous) - 1 AS missed_days",
    )
    return gaps.where("missed_days > 0")


def find_incidents(task_runs: DataFrame) -> DataFrame:
    """Return each streak of runs without a passing row count check, and the date of the run that ended it."""
    runs = task_runs.groupBy(*RUN_KEY).agg(F.expr(f"any({CONFIRMED}) AS good"))
    ordered = OrderedGroups.of(
        runs, ["dag_id"], ["execution_date"], Skew.measure(task_runs, ["dag_id"])
    )
    failed = ordered.after(
        recovered_at=nearest_non_null(F.expr("if(good, execution_date, NULL)"))
    ).rows.where("NOT good")
    streaks = failed.groupBy("dag_id", "recovered_at").agg(
        F.min("execution_date").alias("first_failed"),
        F.max("execution_date").alias("last_failed"),
        F.count("*").alias("failed_runs"),
    )
    return streaks.select(
        "dag_id", "first_failed", "last_failed", "failed_runs", "recovered_at"
    )


def compute_task_stats(task_runs: DataFrame) -> DataFrame:
    """Count attempts, runs, failed runs and runs that succeeded on retry, per job and task.

    Also compute the median and p95 duration of error-free attempts.
    """
    task_keys = ["dag_id", "task_id"]
    runs = task_runs.groupBy(*task_keys, "execution_date").agg(
        F.count("*").alias("tries"), F.count("error_text").alias("errors")
    )
    outcomes = runs.groupBy(*task_keys).agg(
        F.sum("tries").alias("tries"),
        F.count("*").alias("runs"),
        F.expr("count_if(errors = tries) AS failed_runs"),
        F.expr("count_if(errors > 0 AND errors < tries) AS rescued_runs"),
    )
    durations = (
        task_runs.where("error_text IS NULL")
        .select(
            *task_keys,
            "try_id",
            seconds_between("started_at", "ended_at").alias("seconds"),
        )
        .where("seconds >= 0")
    )
    duration_percentiles = (
        with_group_positions(durations, task_keys, "seconds", "try_id")
        .groupBy(*task_keys)
        .agg(
            percentile("seconds", 0.5).alias("median_seconds"),
            percentile("seconds", 0.95).alias("p95_seconds"),
        )
    )
    return outcomes.join(duration_percentiles, task_keys, "left")


def missed_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find the days on which a nightly job did not run, as date ranges to backfill."""
    return find_run_gaps(read_source(spark, source, "task_runs"))


def failure_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Group each job's consecutive failed runs into incidents and report when it recovered."""
    return find_incidents(read_source(spark, source, "task_runs"))


def task_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often each task fails, how often it succeeds on retry and how long it takes."""
    return compute_task_stats(read_source(spark, source, "task_runs"))
