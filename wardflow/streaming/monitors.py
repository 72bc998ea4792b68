"""Streaming monitors in which later records can retract earlier results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardflow.audit.tries import CONFIRMED, RUN_KEY, RUN_COLUMNS
from wardflow.functions.times import interval_literal
from wardflow.operators.ordered import OrderedGroups, nearest_non_null
from wardflow.operators.records import (
    drop_incomplete_rows,
    union_by_name,
    version_struct,
)
from wardflow.scope import Scope
from wardflow.sources.catalog import SOURCE_TABLES, Source
from wardflow.sources.scratch import checkpoint_to_storage
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table
from wardflow.streaming.feeds import StreamJob, replay

STAY_REPORTS = TableSpec(
    "stay_reports",
    SOURCE_TABLES["stays"].columns,
    key=("admission_no",),
    fold=(
        "max(struct(arrived_at, patient_id, facility_id, is_valid, admitted_at, discharged_at, status_code))",
    ),
)
OPEN_STAYS = TableSpec(
    "open_stays",
    "admission_no bigint, facility_id bigint, admitted_at timestamp_ntz",
    key=("admission_no",),
)
INPATIENTS = TableSpec(
    "current_inpatients",
    "facility_id bigint, open_stays bigint, closed_stays bigint, oldest_open timestamp_ntz",
)
LOAD_EVENTS = TableSpec(
    "load_events",
    f"try_id bigint, {RUN_COLUMNS}, ended_at timestamp_ntz, is_check boolean, confirms boolean",
    period="execution_date",
)
OPEN_ALERTS = TableSpec(
    "unconfirmed_loads",
    f"try_id bigint, {RUN_COLUMNS}, exported_at timestamp_ntz, reason string",
    period="execution_date",
)

_IS_COUNTABLE = "is_valid <=> 1 AND facility_id IS NOT NULL AND admitted_at IS NOT NULL"
_IS_OPEN = f"({_IS_COUNTABLE} AND discharged_at IS NULL)"
_IS_CLOSED = f"({_IS_COUNTABLE} AND discharged_at IS NOT NULL)"


def detect_stay_changes(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stays that ``batch_df`` inserts or updates, with their ``old`` (if any) and ``new`` versions."""
    version = version_struct(batch_df, "admission_no")
    return (
        union_by_name(existing_df.withColumn("known", F.lit(True)), batch_df)
        .groupBy("admission_no")
        .agg(
            F.max(F.when(F.col("known"), version)).alias("old"),
            F.max(version).alias("new"),
        )
        .where("NOT old <=> new")
    )


def update_inpatient_counts(
    counts: DataFrame, changes: DataFrame, open_stays: DataFrame
) -> DataFrame:
    """Apply ``detect_stay_changes`` output per facility: update closed counts incrementally and recount open stays."""
    combined = union_by_name(
        counts.select("facility_id", "closed_stays"),
        changes.select("old.*")
        .where(_IS_CLOSED)
        .selectExpr("facility_id", "-1L AS closed_stays"),
        changes.select("new.*")
        .where(_IS_CLOSED)
        .selectExpr("facility_id", "1L AS closed_stays"),
        open_stays.select("facility_id", "admitted_at"),
    )
    facility_counts = combined.groupBy("facility_id").agg(
        F.count("admitted_at").alias("open_stays"),
        F.expr("coalesce(sum(closed_stays), 0) AS closed_stays"),
        F.min("admitted_at").alias("oldest_open"),
    )
    return facility_counts.where("open_stays + closed_stays > 0")


def inpatient_monitor() -> StreamJob:
    """Build a job that counts open and closed stays per facility, looking up history only for stays in the batch."""

    def sink(stays: DataFrame, output: str) -> DataStreamWriter:
        spark = stays.sparkSession
        reports, open_stays, counts = (
            Table(spark, output, spec)
            for spec in (STAY_REPORTS, OPEN_STAYS, INPATIENTS)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            existing_df = reports.holding(batch_df.select("admission_no").distinct())
            changes = checkpoint_to_storage(detect_stay_changes(existing_df, batch_df))
            latest_stays = changes.select("admission_no", "new.*")
            open_stays.upsert(latest_stays, batch_id, deleted=f"NOT {_IS_OPEN}")
            counts.replace(
                update_inpatient_counts(counts.read(), changes, open_stays.read()),
                position=batch_id,
            )
            # Write the reports last so that retrying a partially applied batch detects the same changes.
            reports.append(latest_stays, batch_id)

        return drop_incomplete_rows(stays, "admission_no").writeStream.foreachBatch(
            process_batch
        )

    return StreamJob("stays", "arrived_at", INPATIENTS, sink)


def extract_load_events(task_runs: DataFrame) -> DataFrame:
    """Return the exports and count checks that completed without an error."""
    completed = task_runs.where(
        "error_text IS NULL AND ended_at IS NOT NULL AND task_id IN ('export', 'compare')"
    )
    return completed.selectExpr(
        "try_id",
        *RUN_KEY,
        "ended_at",
        "task_id = 'compare' AS is_check",
        f"{CONFIRMED} AS confirms",
    )


def find_unconfirmed_exports(events: DataFrame, within: timedelta) -> DataFrame:
    """Return the exports from ``extract_load_events`` that no check in the same run confirms by the deadline."""
    deadline = F.col("ended_at") + interval_literal(within)
    exports = (
        OrderedGroups.of(events, RUN_KEY, ["ended_at", "is_check", "try_id"])
        .after(
            checked_at=nearest_non_null(F.expr("if(is_check, ended_at, NULL)")),
            confirmed_at=nearest_non_null(F.expr("if(confirms, ended_at, NULL)")),
        )
        .rows.where("NOT is_check")
    )
    reason = F.when(F.col("checked_at") <= deadline, "mismatch").otherwise("unchecked")
    unconfirmed = exports.where(
        F.col("confirmed_at").isNull() | (F.col("confirmed_at") > deadline)
    )
    return unconfirmed.select(
        "try_id",
        *RUN_KEY,
        F.col("ended_at").alias("exported_at"),
        reason.alias("reason"),
    )


def load_monitor(within: timedelta = timedelta(minutes=30)) -> StreamJob:
    """Build a job that maintains an alert per unconfirmed export, recomputing each batch's execution date range."""

    def sink(task_runs: DataFrame, output: str) -> DataStreamWriter:
        spark = task_runs.sparkSession
        events = Table(spark, output, LOAD_EVENTS)
        alerts = Table(spark, output, OPEN_ALERTS)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            events.append(batch_df, batch_id)
            min_date, max_date = batch_df.agg(
                F.min("execution_date"), F.max("execution_date")
            ).first()
            if min_date:
                batch_scope = Scope(min_date, max_date + timedelta(microseconds=1))
                alerts.replace(
                    find_unconfirmed_exports(events.read(batch_scope), within),
                    batch_scope,
                    batch_id,
                )

        return extract_load_events(task_runs).writeStream.foreachBatch(process_batch)

    unused_columns = (
        "try_number",
        "started_at",
        "retries",
        "retry_delay_s",
        "hospital_name",
    )
    return StreamJob("task_runs", "ended_at", OPEN_ALERTS, sink, unused=unused_columns)


def stream_current_inpatients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream admissions, discharges and corrections into a live count of inpatients per facility."""
    return replay(spark, inpatient_monitor(), source, output)


def stream_unconfirmed_loads(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream task events and alert on every export that no count check confirms within 30 minutes."""
    return replay(spark, load_monitor(), source, output)
