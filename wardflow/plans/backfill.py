"""Month-by-month metric backfills that can be interrupted at any point and resumed."""

import json
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import month_start
from wardflow.metrics.clinical import lab_order_counts
from wardflow.scope import FULL_SCOPE, Scope, next_month_start
from wardflow.sources import files
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import resolve_output_folder, get_shared_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table

LAB_ORDER_COUNTS = TableSpec(
    "lab_order_counts",
    "facility_id bigint NOT NULL, day date NOT NULL, test_code bigint NOT NULL, test_count bigint NOT NULL",
    period="day",
)


def backfill(
    destination: Table,
    extract: Callable[[Scope], DataFrame],
    stop_after_loads: int | None = None,
) -> None:
    """Load the output of ``extract`` for each month after the last completed one, oldest first.

    A month is marked complete only after its rows are written. A month that was written but not marked is
    overwritten by the next run. ``stop_after_loads`` exits in that state to simulate a crash.
    The source is scanned once per run, not once per month.
    """
    spark = destination.spark
    remaining_scope, run_number = FULL_SCOPE, 1
    if progress_files := _list_progress_files(destination):
        last_progress = json.loads(files.read_text(spark, progress_files[-1]))
        remaining_scope = Scope(
            start=next_month_start(date.fromisoformat(last_progress["month_start"]))
        )
        run_number = last_progress["finished_in_run"] + 1
    with files.working_folder(spark, get_shared_folder(spark), "backfill") as folder:
        staging_table = Table(spark, folder, destination.spec)
        staging_table.append(extract(remaining_scope))
        monthly_counts = sorted(
            staging_table.read()
            .groupBy(month_start(destination.spec.period))
            .count()
            .collect()
        )
        for load_count, (month, source_count) in enumerate(monthly_counts, start=1):
            destination.replace(
                staging_table.read(Scope.month(month)), Scope.month(month)
            )
            if load_count == stop_after_loads:
                return
            progress = {
                "month_start": str(month),
                "source_row": source_count,
                "finished_in_run": run_number,
            }
            files.write_text_atomically(
                spark,
                f"{destination.path}/backfilled/{month}.json",
                json.dumps(progress),
            )


def read_backfill_progress(destination: Table) -> DataFrame:
    """Return one row per completed month, with its source row count and the run that completed it."""
    reader = destination.spark.read.schema(
        "month_start date, source_row bigint, finished_in_run int"
    )
    return reader.json(_list_progress_files(destination))


def _list_progress_files(destination: Table) -> list[str]:
    folder = f"{destination.path}/backfilled"
    return [f"{folder}/{name}" for name in files.list_names(destination.spark, folder)]


def resume_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    stop_after_loads: int = 0,
) -> DataFrame:
    """Resume the backfill of lab order counts and return a reconciliation row for each month.

    If ``stop_after_loads`` is nonzero, an initial run writes that many months and stops before marking the
    last one complete. A second run then resumes from persisted state only.
    """
    output = resolve_output_folder(spark, output)

    def extract(scope: Scope) -> DataFrame:
        return lab_order_counts(read_source(spark, source, "lab_orders", scope), scope)

    if stop_after_loads:
        backfill(Table(spark, output, LAB_ORDER_COUNTS), extract, stop_after_loads)
    destination = Table(spark, output, LAB_ORDER_COUNTS)
    backfill(destination, extract)
    by_month = destination.read().groupBy(month_start("day").alias("month_start"))
    totals = by_month.agg(
        F.count("*").alias("destination_row"), F.sum("test_count").alias("test_total")
    )
    reconciliation = read_backfill_progress(destination).join(
        totals, "month_start", "left"
    )
    return reconciliation.select(
        "month_start", "source_row", "destination_row", "test_total", "finished_in_run"
    )
