"""Steps shared by all scheduled transfers: create the table, export to staging, load and reconcile."""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import timedelta
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from wardflow.audit.reconcile import CountMismatchError, compare_counts
from wardflow.audit.run import Run, TaskAttempt
from wardflow.operators.records import filter_valid_rows
from wardflow.scope import FULL_SCOPE, Scope
from wardflow.session import run_concurrently
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.database import Database
from wardflow.sources.scratch import checkpoint_to_storage
from wardflow.sources.spec import LOAD_TIME, TableSpec
from wardflow.sources.staging import read_staged, staging_folder, write_staged

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransferJob:
    """Configuration for a transfer job.

    ``extract`` takes the source tables named in ``inputs``, followed by the scope. Rows matching the SQL
    predicate ``set_aside`` are written to a quarantine table. With ``recount_source``, reconciliation
    rereads the live source instead of using the exported count. With ``per_hospital``, that recount is
    grouped by ``facility_id`` and ``facility_name``, and the logs include the hospital name.
    """

    destination: TableSpec
    inputs: tuple[str, ...]
    extract: Callable[..., DataFrame]
    header: bool = True
    set_aside: str | None = None
    recount_source: bool = False
    per_hospital: bool = False

    @property
    def name(self) -> str:
        return self.destination.name

    @property
    def side_table(self) -> TableSpec:
        """The quarantine table spec: the destination schema with all columns nullable."""
        nullable_columns = self.destination.columns.replace(" NOT NULL", "")
        return replace(
            self.destination, name=f"{self.name}_set_aside", columns=nullable_columns
        )

    def rows(self, spark: SparkSession, source: Source, scope: Scope) -> DataFrame:
        return self.extract(
            *(read_source(spark, source, name, scope) for name in self.inputs), scope
        )

    def check(self, scope: Scope) -> None:
        """Raise ValueError if the facility codes do not fit the destination schema, since retrying cannot help."""
        if scope.facilities is not None:
            scope.facility_codes(self.destination.schema)


@dataclass(frozen=True)
class TransferResult:
    """The destination rows within the scope and the row count reconciliation result."""

    rows: DataFrame
    source_row: int
    destination_row: int
    matched: bool


def transfer(
    run: Run, job: TransferJob, source: Source, scope: Scope = FULL_SCOPE
) -> TransferResult:
    """Overwrite the destination rows within ``scope``, retrying the whole transfer per the run's retry policy."""
    for try_number in range(1, run.retry.retries + 1):
        try:
            return _TransferAttempt(run, job, source, scope, try_number).carry_out()
        except Exception:
            logger.warning(
                "%s starts over in %s", job.name, run.retry.delay, exc_info=True
            )
            sleep(run.retry.delay.total_seconds())
    return _TransferAttempt(run, job, source, scope, run.retry.retries + 1).carry_out()


def run_single_transfer(
    spark: SparkSession,
    job: TransferJob,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run one standalone transfer and return the loaded rows. Raise CountMismatchError if row counts differ."""
    job.check(scope)
    with Run(spark, output, database=database) as run:
        result = transfer(run, job, source, scope)
    if not result.matched:
        raise CountMismatchError(job.name, result.source_row, result.destination_row)
    return result.rows.drop(LOAD_TIME)


@dataclass
class _TransferAttempt:
    run: Run
    job: TransferJob
    source: Source
    scope: Scope
    try_number: int
    hospital_name: str | None = None

    def carry_out(self) -> TransferResult:
        spark, job = self.run.spark, self.job
        with self._task("create") as create_task:
            create_task.hospital_name = self.hospital_name = self._hospitals()
            destination = self.run.table(job.destination)
        with staging_folder(spark, self.run.output, job.name) as staging_path:
            with self._task("export") as export_task:
                source_df = self._extract()
                export_task.source_row = self._export(source_df, staging_path)
            with self._task("load"):
                destination.replace(
                    read_staged(spark, staging_path, source_df.schema, job.header),
                    self.scope,
                )
        with self._task("compare") as compare_task:
            destination_df = destination.read(self.scope)
            matched = self._compare(
                compare_task, destination_df, export_task.source_row
            )
        return TransferResult(
            destination_df,
            compare_task.source_row,
            compare_task.destination_row,
            matched,
        )

    def _task(self, name: str) -> AbstractContextManager[TaskAttempt]:
        attempt = TaskAttempt(
            self.job.name, name, self.try_number, hospital_name=self.hospital_name
        )
        attempt.first_day, attempt.data_day = (
            self.scope.start,
            self.scope.end and self.scope.end - timedelta(days=1),
        )
        return self.run.task(attempt)

    def _hospitals(self) -> str | None:
        """Return the hospital label for job-level log entries and alerts."""
        if not self.job.per_hospital:
            return None
        if self.scope.facilities is None:
            return "All hospitals"
        facilities = filter_valid_rows(
            read_source(self.run.spark, self.source, "facilities"), "facility_name"
        )
        scoped_facilities = Scope(facilities=self.scope.facilities).select(facilities)
        return ", ".join(
            sorted(
                name
                for (name,) in scoped_facilities.select("facility_name")
                .distinct()
                .collect()
            )
        )

    def _extract(self) -> DataFrame:
        return self.job.rows(self.run.spark, self.source, self.scope)

    def _loadable(self, rows: DataFrame) -> DataFrame:
        return rows.where(f"NOT ({self.job.set_aside})") if self.job.set_aside else rows

    def _export(self, rows: DataFrame, staging_path: str) -> int:
        """Stage valid rows, quarantine invalid rows and return the staged row count."""
        job = self.job
        if job.set_aside is None:
            return write_staged(rows, staging_path, job.header)
        rows = checkpoint_to_storage(rows)
        staged_count, _ = run_concurrently(
            self.run.spark,
            lambda: write_staged(self._loadable(rows), staging_path, job.header),
            lambda: self.run.table(job.side_table).replace(
                rows.where(job.set_aside), self.scope
            ),
        )
        return staged_count

    def _compare(
        self, compare_task: TaskAttempt, destination_df: DataFrame, exported_count: int
    ) -> bool:
        """Record the source and destination row counts on ``compare_task`` and return whether they match."""
        if not self.job.recount_source:
            compare_task.source_row, compare_task.destination_row = (
                exported_count,
                destination_df.count(),
            )
            return compare_task.source_row == compare_task.destination_row
        source_df = self._loadable(self._extract())
        if self.job.per_hospital and not self.run.outcomes_only:
            hospital_counts = compare_counts(
                source_df, destination_df, ["facility_id", "facility_name"]
            ).selectExpr(
                f"'{self.job.name}.' || facility_id AS dag_id",
                "facility_name AS hospital_name",
                "source_row",
                "destination_row",
            )
            return self.run.record_parts(compare_task, hospital_counts)
        compare_task.source_row, compare_task.destination_row, matched = compare_counts(
            source_df, destination_df, []
        ).first()
        return matched
