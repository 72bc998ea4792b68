"""Audit ledgers of source and destination row counts for each run."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.audit.tries import RUN_KEY, RUN_COLUMNS
from wardflow.functions.times import (
    LOCAL_OFFSET,
    LOCAL_OFFSET_TEXT,
    format_iso_timestamp,
    local_day,
    local_time,
)
from wardflow.operators.skew import salted_join
from wardflow.scope import Scope
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table

_COUNT_COLUMNS = "source_row bigint, destination_row bigint"

# A run's counts cover first_day through data_day. A null bound is either open-ended or unknown.
COUNT_LEDGER = TableSpec(
    "count_ledger",
    f"{RUN_COLUMNS}, local_run_time string, {_COUNT_COLUMNS}, outcome string, first_day date, data_day date",
    key=RUN_KEY,
    period="execution_date",
)
EXPORT_LEDGER = TableSpec(
    "export_ledger",
    f"try_id bigint, {RUN_COLUMNS}, {_COUNT_COLUMNS}",
    key=("try_id", "execution_date"),
    period="execution_date",
)
DELIVERY_OUTCOMES = TableSpec(
    "delivery_outcomes",
    f"{RUN_COLUMNS}, recorded boolean, {_COUNT_COLUMNS}, matched boolean",
    key=RUN_KEY,
    period="execution_date",
)


def _last_reported_count(count: str) -> Column:
    """Return an aggregate for the latest non-null value of the column named by ``count``, by attempt start time."""
    return F.expr(
        f"max_by({count}, struct(started_at, try_id)) FILTER (WHERE {count} IS NOT NULL) AS {count}"
    )


def classify_count_outcome(source_count: Column, destination_count: Column) -> Column:
    counts_match = source_count == destination_count
    return (
        F.when(counts_match, "matched")
        .when(~counts_match, "mismatched")
        .otherwise("incomplete")
    )


def build_ledger_entries(task_runs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per run with its latest reported counts and ``extra_columns``, and the comparison outcome."""
    reported_df = task_runs_df.where(
        "source_row IS NOT NULL OR destination_row IS NOT NULL"
    )
    counts_df = reported_df.groupBy(*RUN_KEY).agg(
        *map(_last_reported_count, ("source_row", "destination_row", *extra_columns))
    )
    return counts_df.select(
        *RUN_KEY,
        format_iso_timestamp(local_time("execution_date"), LOCAL_OFFSET_TEXT).alias(
            "local_run_time"
        ),
        "source_row",
        "destination_row",
        classify_count_outcome(F.col("source_row"), F.col("destination_row")).alias(
            "outcome"
        ),
        *extra_columns,
    )


def build_nightly_ledger_entries(task_runs_df: DataFrame) -> DataFrame:
    """Build ledger entries for nightly runs, with ``data_day`` set to the day before the local run date."""
    return build_ledger_entries(task_runs_df).withColumn(
        "data_day", local_day("execution_date") - 1
    )


def count_delivered_rows(staged_lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each run's data lines as ``destination_row`` and apply ``extra_aggs``. Only billing files have a header."""
    row_count = F.expr(
        "count_if(layout != 'billing' OR line_no != 1) AS destination_row"
    )
    return staged_lines_df.groupBy(*RUN_KEY).agg(row_count, *extra_aggs)


def _join_recorded_and_delivered(
    task_runs_df: DataFrame, staged_lines_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    recorded_df = (
        task_runs_df.where("source_row IS NOT NULL")
        .groupBy(*RUN_KEY)
        .agg(_last_reported_count("source_row"))
    )
    delivered_df = count_delivered_rows(
        staged_lines_df.where("layout IN ('billing', 'history')"), *extra_aggs
    )
    return recorded_df.join(delivered_df, list(RUN_KEY), "full")


def build_delivery_outcomes(
    task_runs_df: DataFrame, staged_lines_df: DataFrame
) -> DataFrame:
    """Compare each run's recorded row count with its delivered row count, treating a missing count as 0."""
    return (
        _join_recorded_and_delivered(task_runs_df, staged_lines_df)
        .selectExpr(
            *RUN_KEY,
            "source_row IS NOT NULL AS recorded",
            "source_row",
            "destination_row",
        )
        .fillna(0, ["source_row", "destination_row"])
        .withColumn("matched", F.expr("source_row = destination_row"))
    )


def find_file_errors(task_runs_df: DataFrame, staged_lines_df: DataFrame) -> DataFrame:
    """Return runs whose staged file fails reconciliation, labelled with the first matching ``fault``.

    A billing file is ``headerless`` if its first line starts like a date; the loader would skip that line.
    """
    is_headerless = F.expr(
        """any(layout = 'billing' AND line_no = 1 AND line_text RLIKE '^"?[0-9]') AS headerless"""
    )
    fault = (
        F.when(F.expr("destination_row IS NULL AND source_row != 0"), "missing")
        .when(F.col("headerless"), "headerless")
        .when(F.expr("source_row IS NULL"), "unrecorded")
        .when(F.expr("destination_row < source_row"), "short")
        .when(
            F.expr("source_row > 0 AND destination_row - source_row = source_row"),
            "doubled",
        )
        .when(F.expr("destination_row > source_row"), "long")
    )
    classified_df = _join_recorded_and_delivered(
        task_runs_df, staged_lines_df, is_headerless
    ).withColumn("fault", fault)
    return classified_df.where("fault IS NOT NULL").select(
        *RUN_KEY, "fault", "source_row", "destination_row"
    )


def fill_destination_counts(
    ledger: Table, staged_lines_df: DataFrame, day: date
) -> None:
    """Set ``destination_row`` to the delivered row count for the ledger rows of one local day."""
    start_utc = datetime.combine(day, time.min) - LOCAL_OFFSET
    day_scope = Scope(start_utc, start_utc + timedelta(days=1))
    delivered_df = count_delivered_rows(
        day_scope.select(staged_lines_df, "execution_date")
    )
    updated_df = salted_join(
        ledger.read(day_scope).drop("destination_row"), delivered_df, RUN_KEY, "left"
    )
    ledger.replace(updated_df.fillna(0, ["destination_row"]), day_scope)


def count_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert one row per run into the row-count ledger and return the ledger."""
    ledger = Table(spark, resolve_output_folder(spark, output), COUNT_LEDGER)
    ledger.upsert(build_nightly_ledger_entries(read_source(spark, source, "task_runs")))
    return ledger.read().drop("first_day", "data_day")


def reconcile_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reconcile extracted and delivered row counts, and upsert one outcome per run."""
    task_runs_df = read_source(spark, source, "task_runs")
    staged_lines_df = read_source(spark, source, "staged_lines")
    outcomes_table = Table(
        spark, resolve_output_folder(spark, output), DELIVERY_OUTCOMES
    )
    outcomes_table.upsert(build_delivery_outcomes(task_runs_df, staged_lines_df))
    return outcomes_table.read()


def staged_file_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Report the fault in each invalid staging file so the sender knows what to redeliver."""
    return find_file_errors(
        read_source(spark, source, "task_runs"),
        read_source(spark, source, "staged_lines"),
    )


def update_ledger_day(
    spark: SparkSession, source: Source, day: date, output: str | None = None
) -> DataFrame:
    """Append new export attempts to the ledger, then fill in the destination counts for one local day."""
    ledger = Table(spark, resolve_output_folder(spark, output), EXPORT_LEDGER)
    ledger.append(
        ledger.lacking(
            read_source(spark, source, "task_runs").where("task_id = 'export'")
        )
    )
    fill_destination_counts(ledger, read_source(spark, source, "staged_lines"), day)
    return ledger.read()
