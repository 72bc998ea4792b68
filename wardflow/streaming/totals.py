"""Streaming aggregations of counts and sums per facility and period."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardflow.functions.times import day_of, floor_minutes, interval_literal
from wardflow.metrics.billing import filter_paid_receipts
from wardflow.metrics.clinical import final_prescriptions
from wardflow.metrics.exchange import filter_countable_calls, record_and_token_counts
from wardflow.metrics.shared import join_code_names
from wardflow.operators.records import filter_valid_rows
from wardflow.operators.skew import can_broadcast
from wardflow.scope import Scope
from wardflow.session import run_concurrently
from wardflow.sources.catalog import SOURCE_TABLES, Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage, resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table
from wardflow.streaming.feeds import StreamJob, replay

CLOSED_DAYS = TableSpec(
    "closed_visit_days",
    "facility_id bigint, day date, visit_count bigint",
    period="day",
)
VISIT_DAYS = TableSpec(
    "live_visit_counts", CLOSED_DAYS.columns, key=("facility_id", "day"), period="day"
)
DIVERTED_VISITS = TableSpec(
    "diverted_visits",
    f"{SOURCE_TABLES['visits'].columns}, reason string",
    period="arrived_at",
)
PRESCRIPTION_COUNTS = TableSpec(
    "live_prescription_counts",
    "facility_id bigint, day date, rx_count bigint",
    key=("facility_id", "day"),
    period="day",
)
LATE_PRESCRIPTIONS = TableSpec(
    "late_prescriptions", SOURCE_TABLES["prescriptions"].columns, period="arrived_at"
)
BILLING_TOTALS = TableSpec(
    "live_billing_totals",
    "facility_id bigint, day date, payment_mode string, receipt_count bigint, total_bill decimal(28,2), "
    "last_arrival timestamp_ntz",
    key=("facility_id", "day", "payment_mode"),
    period="day",
)
COUNTED_CALLS = TableSpec(
    "counted_calls",
    "log_id bigint, entered_at timestamp_ntz",
    key=("log_id", "entered_at"),
    period="entered_at",
)
EXCHANGE_COUNTS = TableSpec(
    "live_exchange_counts",
    "facility_id string, hour_start timestamp_ntz, record_count bigint, token_count bigint",
    key=("facility_id", "hour_start"),
    period="hour_start",
)

_DAY = timedelta(days=1)


def _is_on_time(grace: timedelta) -> Column:
    """Return a predicate for rows that arrived before the end of their event day plus ``grace``."""
    return F.col("arrived_at") < F.to_date("entered_at").cast(
        "timestamp_ntz"
    ) + interval_literal(_DAY + grace)


def _add_counts(table: Table, increments: DataFrame, batch_id: int) -> None:
    def sum_by_key(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in existing_df.columns
            if name not in table.spec.key
        )
        return existing_df.unionByName(new_df).groupBy(*table.spec.key).agg(*sums)

    table.merge(increments, sum_by_key, batch_id)


def _finalise_days(
    counts: Table, closed: Table, cutoff: date | None, batch_id: int | None = None
) -> None:
    """Publish the counts for days after the last closed day and before ``cutoff``."""
    last_closed = closed.last_day()
    if not (last_closed and cutoff and cutoff <= last_closed):
        daily_counts = counts.read(Scope(last_closed, cutoff))
        closed.append(
            (
                daily_counts.where(f"day > DATE '{last_closed}'")
                if last_closed
                else daily_counts
            ),
            batch_id,
        )


def day_closer(grace: timedelta = _DAY) -> StreamJob:
    """Build a job that appends each facility's daily visit count once, when a later day's visits close that day.

    A visit is counted if it arrived on its event day or within ``grace`` after, and the day is still open. All
    other visits go to a side table with a reason. Open days are staged in a table because Spark's built-in
    watermark would silently drop those visits and cannot be forced to close the final days.
    """

    def sink(visits: DataFrame, output: str) -> DataStreamWriter:
        spark = visits.sparkSession
        counts, closed, diverted = (
            Table(spark, output, spec)
            for spec in (VISIT_DAYS, CLOSED_DAYS, DIVERTED_VISITS)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            reason = (
                F.when(F.isnull("entered_at"), "undated")
                .when(F.expr("arrived_at < to_date(entered_at)"), "early")
                .when(~_is_on_time(grace), "late")
                .when(F.to_date("entered_at") <= F.lit(closed.last_day()), "closed")
            )
            classified = batch_df.withColumn("reason", reason)
            by_day = classified.where("reason IS NULL").groupBy(
                "facility_id", day_of("entered_at")
            )
            run_concurrently(
                spark,
                lambda: _add_counts(
                    counts,
                    by_day.agg(F.count("patient_id").alias("visit_count")),
                    batch_id,
                ),
                lambda: diverted.append(
                    classified.where("reason IS NOT NULL"), batch_id
                ),
            )
            # Finalise days last so that retrying a partially applied batch sees the same open days.
            if (latest_day := counts.last_day()) and latest_day - date.min > grace:
                _finalise_days(
                    counts,
                    closed,
                    (datetime.combine(latest_day, time.min) - grace).date(),
                    batch_id,
                )

        return filter_valid_rows(visits, "facility_id").writeStream.foreachBatch(
            process_batch
        )

    return StreamJob("visits", "arrived_at", CLOSED_DAYS, sink, needs_order=True)


def prescription_counter(grace: timedelta = _DAY) -> StreamJob:
    """Build a job that counts prescriptions per day until ``grace`` after the day ends, diverting late rows.

    Lateness is based on each row's arrival time rather than a watermark, so open days are visible immediately
    and the counts are independent of batch boundaries and file order.
    """

    def sink(prescriptions: DataFrame, output: str) -> DataStreamWriter:
        spark = prescriptions.sparkSession
        on_time = _is_on_time(grace)
        counts = Table(spark, output, PRESCRIPTION_COUNTS)
        late = Table(spark, output, LATE_PRESCRIPTIONS)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            by_day = batch_df.where(on_time).groupBy(
                "facility_id", day_of("entered_at")
            )
            run_concurrently(
                spark,
                lambda: _add_counts(
                    counts,
                    by_day.agg(F.count("patient_id").alias("rx_count")),
                    batch_id,
                ),
                lambda: late.append(batch_df.where(~on_time), batch_id),
            )

        return final_prescriptions(prescriptions).writeStream.foreachBatch(
            process_batch
        )

    return StreamJob("prescriptions", "arrived_at", PRESCRIPTION_COUNTS, sink)


def billing_keeper(payment_modes: DataFrame) -> StreamJob:
    """Build a job that totals billing per facility, day and payment mode, restating past days for late receipts.

    The streaming state holds one row per group, so it grows with the number of days rather than receipts.
    """
    mode_lookup = (
        F.broadcast(payment_modes) if can_broadcast(payment_modes) else payment_modes
    )

    def sink(payments: DataFrame, output: str) -> DataStreamWriter:
        table = Table(payments.sparkSession, output, BILLING_TOTALS)
        receipts = join_code_names(
            filter_paid_receipts(payments, "facility_id", "paid_at"),
            mode_lookup,
            "mode_id",
        )
        totals = receipts.groupBy(
            "facility_id", day_of("paid_at"), F.col("mode_name").alias("payment_mode")
        ).agg(
            F.count("*").alias("receipt_count"),
            F.sum("amount").alias("total_bill"),
            F.max("arrived_at").alias("last_arrival"),
        )
        writer = totals.writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_id: table.upsert(
                checkpoint_to_storage(batch_df), batch_id
            )
        )

    unused_columns = ("receipt_no", "patient_id")
    return StreamJob(
        "payments",
        "arrived_at",
        BILLING_TOTALS,
        sink,
        has_state=True,
        unused=unused_columns,
    )


def exchange_monitor() -> StreamJob:
    """Build a job that counts linked records and issued tokens per facility and hour, deduplicating logged calls."""

    def sink(exchange_log: DataFrame, output: str) -> DataStreamWriter:
        spark = exchange_log.sparkSession
        counts = Table(spark, output, EXCHANGE_COUNTS)
        seen_calls = Table(spark, output, COUNTED_CALLS)
        hour = floor_minutes("entered_at", 60).alias("hour_start")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_calls = checkpoint_to_storage(
                seen_calls.lacking(checkpoint_to_storage(batch_df.distinct()))
            )
            _add_counts(
                counts,
                new_calls.groupBy("facility_id", hour).agg(*record_and_token_counts()),
                batch_id,
            )
            # Mark calls as seen last so that retrying a partially applied batch treats the same calls as new.
            seen_calls.append(new_calls, batch_id)

        return filter_countable_calls(exchange_log).writeStream.foreachBatch(
            process_batch
        )

    return StreamJob("exchange_log", "arrived_at", EXCHANGE_COUNTS, sink)


def stream_daily_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    open_from: date | None = None,
) -> DataFrame:
    """Stream visits into final daily counts, each published once, and route rejected visits to a side table.

    After the replay, all remaining open days are finalised except those on or after ``open_from``.
    """
    output = resolve_output_folder(spark, output)
    replay(spark, day_closer(), source, output)
    closed = Table(spark, output, CLOSED_DAYS)
    _finalise_days(Table(spark, output, VISIT_DAYS), closed, open_from)
    return closed.read()


def stream_daily_prescriptions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream prescriptions into daily counts with a one-day grace period, routing late rows to a side table."""
    return replay(spark, prescription_counter(), source, output)


def stream_daily_billing(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream receipts into daily billing by payment mode, restating past days when late receipts arrive."""
    return replay(
        spark,
        billing_keeper(read_source(spark, source, "payment_modes")),
        source,
        output,
    )


def stream_records_tokens(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream the exchange log into hourly record and token counts, counting each call once."""
    return replay(spark, exchange_monitor(), source, output)
