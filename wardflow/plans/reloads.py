"""Destination table initialization and partial reloads.

A reload restates part of a table to reflect late-arriving records and cancellations received since it was
loaded. If the table does not exist yet, it is first seeded with the data available to the earlier loads.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import timestamp_literal
from wardflow.metrics.clinical import prescription_counts
from wardflow.metrics.visits import visit_counts
from wardflow.operators.records import (
    arrived_same_day,
    drop_incomplete_rows,
    with_cancelled_flag,
)
from wardflow.scope import FULL_SCOPE, Facilities, Scope
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage, resolve_output_folder
from wardflow.sources.spec import LOAD_TIME, TableSpec
from wardflow.sources.table import Table

VISIT_COUNTS = TableSpec(
    "visit_counts",
    f"facility_id bigint NOT NULL, day timestamp_ntz NOT NULL, visit_count int NOT NULL, {LOAD_TIME} timestamp_ntz",
    period="day",
)
RELOADED_VISITS = TableSpec(
    "reloaded_visits",
    "facility_id bigint NOT NULL, day date NOT NULL, visit_count bigint NOT NULL, load_no int",
    period="day",
)
RELOADED_PRESCRIPTIONS = TableSpec(
    "reloaded_prescriptions",
    "facility_id bigint NOT NULL, day date NOT NULL, rx_count bigint NOT NULL, load_no int",
    period="day",
)
REPAIRED_VISITS = TableSpec(
    "repaired_visits",
    "facility_id bigint NOT NULL, day date NOT NULL, visit_count bigint NOT NULL",
    key=("facility_id", "day"),
    period="day",
)

# Values of the load_no column.
FIRST_LOAD, RELOAD = 1, 2


def describe_table(table: Table) -> DataFrame:
    """Return one row per column of a stored table, with its definition and non-null count."""
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(not field.nullable).alias("required"),
            F.count(field.name).alias("filled_rows"),
        )
        for position, field in enumerate(table.stored_schema, start=1)
    ]
    return (
        table.read()
        .agg(F.array(*column_profiles).alias("columns"))
        .select(F.inline("columns"))
    )


def filter_uncancelled_rows(df: DataFrame, key_col: str, scope: Scope) -> DataFrame:
    """Return rows in ``scope`` with a non-null ``entered_at``, excluding cancelled records.

    Cancellations outside the scope also apply.
    """
    scoped_df = drop_incomplete_rows(scope.select(df, "entered_at"), "entered_at")
    return with_cancelled_flag(scoped_df, df, key_col).where("NOT cancelled")


def ensure_destination(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Create and populate the visit-count table if it is missing or empty, then reopen and describe it."""
    output = resolve_output_folder(spark, output)
    destination = Table(spark, output, VISIT_COUNTS)
    if destination.is_empty:
        destination.append(
            visit_counts(
                drop_incomplete_rows(read_source(spark, source, "visits"), "entered_at")
            )
        )
    return describe_table(Table(spark, output, VISIT_COUNTS))


def load_periods(
    spark: SparkSession,
    source: Source,
    scope: Scope,
    output: str | None = None,
    first_load_at: datetime = datetime.max,
    repeats: int = 0,
) -> DataFrame:
    """Reload a date range of the daily visit counts, initially loaded as of ``first_load_at``.

    Days in the range that no longer have visits are deleted, and days outside it are unchanged. The write
    is idempotent and is run ``repeats`` more times to simulate retries.
    """
    visits = read_source(spark, source, "visits")
    table = Table(spark, resolve_output_folder(spark, output), RELOADED_VISITS)
    if table.is_empty:
        snapshot = drop_incomplete_rows(visits, "entered_at").where(
            F.col("arrived_at") < timestamp_literal(first_load_at)
        )
        table.append(visit_counts(snapshot).withColumn("load_no", F.lit(FIRST_LOAD)))
    restated_counts = checkpoint_to_storage(
        visit_counts(filter_uncancelled_rows(visits, "visit_no", scope))
    )
    for _ in range(1 + repeats):
        table.replace(restated_counts.withColumn("load_no", F.lit(RELOAD)), scope)
    return table.read()


def reload_facilities(
    spark: SparkSession,
    source: Source,
    facilities: Facilities,
    output: str | None = None,
) -> DataFrame:
    """Reload the daily prescription counts for the given facilities.

    The table is initially populated by nightly loads. Other facilities' rows are preserved, even on the same days.
    """
    prescriptions = read_source(spark, source, "prescriptions")
    scope = Scope(facilities=facilities)
    table = Table(spark, resolve_output_folder(spark, output), RELOADED_PRESCRIPTIONS)
    if table.is_empty:
        on_time_prescriptions = prescriptions.where(arrived_same_day("entered_at"))
        table.append(
            prescription_counts(on_time_prescriptions).withColumn(
                "load_no", F.lit(FIRST_LOAD)
            )
        )
    restated_counts = prescription_counts(
        filter_uncancelled_rows(prescriptions, "rx_no", scope)
    )
    table.replace(restated_counts.withColumn("load_no", F.lit(RELOAD)), scope)
    return table.read()


def repair_stale_days(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Reconcile the stored daily visit counts with the live source, then upsert and return the corrections.

    The table is initially populated by nightly loads. A count is null on the side missing the facility-day.
    """
    visits = read_source(spark, source, "visits")
    table = Table(spark, resolve_output_folder(spark, output), REPAIRED_VISITS)
    if table.is_empty:
        table.append(visit_counts(visits.where(arrived_same_day("entered_at"))))
    stored_df = table.read(scope).withColumnRenamed("visit_count", "stale_count")
    joined_df = stored_df.join(
        visit_counts(filter_uncancelled_rows(visits, "visit_no", scope)),
        list(table.spec.key),
        "full",
    )
    corrections = checkpoint_to_storage(
        joined_df.where("NOT stale_count <=> visit_count")
    )
    table.upsert(corrections, deleted="visit_count IS NULL")
    return corrections
