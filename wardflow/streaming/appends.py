"""Append-only streaming jobs with exactly-once semantics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardflow.functions.times import floor_minutes
from wardflow.ingest.profiles import (
    PROFILE_COLUMNS,
    REJECTED_RESPONSES,
    extract_first_profiles,
)
from wardflow.session import run_concurrently
from wardflow.sources.catalog import Source
from wardflow.sources.scratch import cached
from wardflow.sources.spec import LOAD_TIME, TableSpec
from wardflow.sources.table import Table
from wardflow.streaming.feeds import StreamJob, replay

POLLED_USERS = TableSpec(
    "polled_users",
    f"response_id bigint, poll_slot timestamp_ntz, {PROFILE_COLUMNS}, {LOAD_TIME} timestamp_ntz",
    period="poll_slot",
)
REJECTED_POLLS = replace(REJECTED_RESPONSES, name="rejected_polls")
VISIT_MESSAGES = TableSpec(
    "visit_messages",
    "visit_no bigint, patient_id bigint, facility_id bigint, is_valid int, entered_at timestamp_ntz",
    key=("visit_no", "patient_id", "facility_id", "is_valid", "entered_at"),
    period="entered_at",
)

_POLL_MINUTES = 30


def profile_appender() -> StreamJob:
    """Build a job that flattens incoming responses, appends them to the users table and quarantines rejects."""

    def sink(responses_df: DataFrame, output: str) -> DataStreamWriter:
        spark = responses_df.sparkSession
        users_table = Table(spark, output, POLLED_USERS)
        rejected_table = Table(spark, output, REJECTED_POLLS)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                run_concurrently(
                    spark,
                    lambda: users_table.append(
                        batch_df.where("reject_reason IS NULL"), batch_id
                    ),
                    lambda: rejected_table.append(
                        batch_df.where("reject_reason IS NOT NULL"), batch_id
                    ),
                )

        profiles_df = extract_first_profiles(responses_df).withColumn(
            "poll_slot", floor_minutes("fetched_at", _POLL_MINUTES)
        )
        return profiles_df.writeStream.foreachBatch(process_batch)

    return StreamJob(
        "profile_payloads", "fetched_at", POLLED_USERS, sink, unused=("url",)
    )


def visit_deduplicator() -> StreamJob:
    """Build a job that deduplicates and appends visit messages, no matter how late the duplicates arrive.

    Duplicates within a batch are combined before the shuffle. An earlier copy can only be stored under the
    same visit date, so the lookup is pruned to the batch's dates and visit number ranges.
    """

    def sink(visits_df: DataFrame, output: str) -> DataStreamWriter:
        table = Table(visits_df.sparkSession, output, VISIT_MESSAGES)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.append(table.lacking(batch_df.distinct()), batch_id)

        return visits_df.select(*VISIT_MESSAGES.key).writeStream.foreachBatch(
            process_batch
        )

    return StreamJob("visits", "arrived_at", VISIT_MESSAGES, sink)


def stream_profiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the half-hourly poll responses into the users table exactly once."""
    return replay(spark, profile_appender(), source, output)


def stream_dedupe_visits(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the visit feed, dropping duplicate messages but keeping corrections."""
    return replay(spark, visit_deduplicator(), source, output)
