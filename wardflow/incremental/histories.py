"""Deduplication of feeds with repeated records into compact history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import day_of
from wardflow.ingest.staged_files import parse_history
from wardflow.operators.ordered import OrderedGroups, nearest_non_null, total
from wardflow.operators.records import drop_incomplete_rows
from wardflow.operators.skew import Skew
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table

_STAY_STATE_COLUMNS = (
    "patient_id",
    "facility_id",
    "is_valid",
    "admitted_at",
    "discharged_at",
    "status_code",
)

STAY_VERSIONS = TableSpec(
    "stay_versions",
    "admission_no bigint, version_no int, patient_id bigint, facility_id bigint, is_valid int, "
    "admitted_at timestamp_ntz, discharged_at timestamp_ntz, status_code int, "
    "known_from timestamp_ntz, known_to timestamp_ntz",
)
COMPACTED_HISTORY = TableSpec(
    "compacted_history",
    "dag_id string, day date, visit_count int, last_run timestamp_ntz, first_count int, copies bigint, "
    "distinct_counts bigint",
)


def build_stay_versions(stays: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of stays: one numbered version per state change, with its validity period."""
    keyed_stays = drop_incomplete_rows(stays, "admission_no")
    snapshots = keyed_stays.groupBy("admission_no", "arrived_at").agg(
        F.max(F.struct(*_STAY_STATE_COLUMNS)).alias("state")
    )
    changes = (
        OrderedGroups.of(
            snapshots,
            ["admission_no"],
            ["arrived_at"],
            Skew.measure(keyed_stays, ["admission_no"]),
        )
        .before(previous=nearest_non_null(F.col("state")))
        .where("NOT state <=> previous")
        .before(earlier_versions=total(F.lit(1)))
        .after(known_to=nearest_non_null(F.col("arrived_at")))
    )
    return changes.rows.selectExpr(
        "admission_no",
        "int(coalesce(earlier_versions, 0) + 1) AS version_no",
        "state.*",
        "arrived_at AS known_from",
        "known_to",
    )


def build_compacted_history(staged_lines: DataFrame) -> DataFrame:
    """Return the latest valid visit count per job and day, with the first count and duplicate statistics."""
    sortable_line = F.struct("execution_date", "line_id", "visit_count")
    by_visit_count = (
        parse_history(staged_lines)
        .where("good")
        .groupBy("dag_id", day_of("day"), "visit_count")
        .agg(
            F.min(sortable_line).alias("oldest"),
            F.max(sortable_line).alias("newest"),
            F.count("*").alias("copies"),
        )
    )
    return by_visit_count.groupBy("dag_id", "day").agg(
        F.expr("max(newest).visit_count AS visit_count"),
        F.expr("max(newest).execution_date AS last_run"),
        F.expr("min(oldest).visit_count AS first_count"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("distinct_counts"),
    )


def stay_version_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the version history of each inpatient stay. Unchanged redeliveries do not create a new version."""
    history = Table(spark, resolve_output_folder(spark, output), STAY_VERSIONS)
    history.replace(build_stay_versions(read_source(spark, source, "stays")))
    return history.read()


def compact_appended_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate a history that is appended in full every night into one current row per job and day."""
    history = Table(spark, resolve_output_folder(spark, output), COMPACTED_HISTORY)
    history.replace(build_compacted_history(read_source(spark, source, "staged_lines")))
    return history.read()
