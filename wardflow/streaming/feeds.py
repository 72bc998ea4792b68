"""Run a streaming job on a landing folder, or replay a stored table through it.

Every job commits a micro-batch's changes together with its batch ID. If Spark retries a committed batch
after a crash, it is detected and skipped, which gives exactly-once semantics.

A job that accepts arbitrarily late data cannot use a watermark to evict state. Per-record state is
therefore kept in tables, which support pruning, rather than on the executors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardflow.functions.times import timestamp_literal
from wardflow.session import fewer_shuffle_partitions
from wardflow.sources import files
from wardflow.sources.catalog import SOURCE_TABLES, Source, read_source
from wardflow.sources.database import Database
from wardflow.sources.deliveries import DeliveryLog
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import LOAD_TIME, TableSpec
from wardflow.sources.table import Table

# Each shuffle partition gets a state store that writes files in every batch, and running totals need only a few.
_MAX_STATE_STORES = 128

# By default Spark ignores files whose modification time is more than a week older than the newest file's.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that consumes the source table ``feed``, whose arrival timestamp column is ``arrival``.

    ``sink`` takes the stream and the output folder, and returns a writer that maintains the table ``result``.
    ``has_state`` marks a job that keeps aggregates in Spark's state store, and ``unused`` lists the source
    columns it never reads. ``needs_order`` marks a job that quarantines out-of-order rows.
    """

    feed: str
    arrival: str
    result: TableSpec
    sink: Callable[[DataFrame, str], DataStreamWriter]
    has_state: bool = False
    unused: tuple[str, ...] = ()
    needs_order: bool = False


def start_stream(
    spark: SparkSession,
    job: StreamJob,
    landing_path: str,
    output: str,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    file_pattern: str = "*",
) -> StreamingQuery:
    """Start the job from its checkpoint, reading Parquet files under ``landing_path`` that match ``file_pattern``.

    ``every`` is the trigger interval. If it is omitted, the query processes all available files and stops.
    """
    checkpoint = f"{output}/checkpoints/{job.result.name}"
    if (
        not files.list_names(spark, checkpoint)
        and Table(spark, output, job.result).position is not None
    ):
        raise RuntimeError(
            f"{checkpoint} is lost, so new batches would pass for old ones; use a new output folder"
        )
    reader = spark.readStream.schema(SOURCE_TABLES[job.feed].columns)
    reader = reader.options(pathGlobFilter=file_pattern, **_UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = job.sink(
        reader.parquet(landing_path, recursiveFileLookup=True), output
    ).trigger(**trigger)
    num_state_stores = (
        min(spark.sparkContext.defaultParallelism, _MAX_STATE_STORES)
        if job.has_state
        else None
    )
    with fewer_shuffle_partitions(spark, num_state_stores):
        return writer.start(checkpointLocation=checkpoint)


def replay(
    spark: SparkSession,
    job: StreamJob,
    source: Source,
    output: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Run the job over a stored table's unprocessed rows and return its result table.

    A table stored as a folder of multiple files is streamed in place, unless the job sets ``needs_order``.
    Otherwise, the columns the job uses are staged in several deliveries, in arrival order. In both cases each
    row is processed once, and the stream stops and restarts from its checkpoint between runs.
    """
    output = resolve_output_folder(spark, output)
    delivery_log = DeliveryLog(spark, output, job.result.name, job.arrival)
    feed_path = f"{source}/{job.feed}.parquet"
    can_stream_in_place = not (
        job.needs_order or isinstance(source, Database) or delivery_log.paths()
    )
    names = files.list_names(spark, feed_path) if can_stream_in_place else []
    if len(names) > 1 and not any("=" in name for name in names):
        for pattern in (names[0], "*"):
            start_stream(
                spark,
                job,
                feed_path,
                output,
                None,
                math.ceil(len(names) / deliveries),
                pattern,
            ).awaitTermination()
    else:
        if delivery_log.paths():
            start_stream(spark, job, delivery_log.folder, output).awaitTermination()
        feed_df = read_source(spark, source, job.feed)
        assign_delivery = partial(_assign_delivery, job.arrival, deliveries)
        for _ in delivery_log.take(
            feed_df, lambda rows: rows.drop(*job.unused), assign_delivery
        ):
            start_stream(spark, job, delivery_log.folder, output).awaitTermination()
    return Table(spark, output, job.result).read().drop(LOAD_TIME)


def _assign_delivery(arrival: str, deliveries: int, rows: DataFrame) -> Column:
    """Bucket rows into similarly sized deliveries by arrival time and return a sortable, zero-padded delivery ID."""
    quantiles = (
        F.approx_percentile(arrival, (index + 1) / deliveries, 100)
        for index in range(deliveries)
    )
    after_cutoff = (
        (F.col(arrival) > timestamp_literal(cutoff)).cast("int")
        for cutoff in rows.agg(*quantiles).first()[:-1]
        if cutoff
    )
    return F.format_string("%06d", sum(after_cutoff, F.lit(0)))
