"""Audit trail for the library's own jobs.

Each task attempt is written to a journal as soon as it ends. The write needs no Spark job, so the record
survives a cluster failure. The journal has the columns of ``task_runs``, so the same logic builds the
ledger, logs and alerts from either, and the reliability reports run on it unchanged.
"""

import json
import logging
import secrets
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timedelta
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardflow.audit import logs
from wardflow.audit.ledger import COUNT_LEDGER, build_ledger_entries
from wardflow.audit.tries import MISMATCHED, RUN_KEY
from wardflow.session import run_concurrently
from wardflow.sources.catalog import SOURCE_TABLES
from wardflow.sources.database import Database, DatabaseTable
from wardflow.sources.files import write_text_atomically, unique_path
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import TableSpec, utc_now
from wardflow.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    retries: int = 1
    delay: timedelta = timedelta(minutes=1)


RETRY_ONCE = RetryPolicy()


@dataclass
class TaskAttempt:
    """A single task attempt. The task sets the row counts, which cover ``first_day`` through ``data_day``."""

    dag_id: str
    task_id: str
    try_number: int = 1
    source_row: int | None = None
    destination_row: int | None = None
    hospital_name: str | None = None
    error_text: str | None = None
    first_day: date | None = None
    data_day: date | None = None
    try_id: int = field(default_factory=lambda: secrets.randbits(63))
    started_at: datetime = field(default_factory=utc_now)


def read_journal(spark: SparkSession, journal_path: str) -> DataFrame:
    """Read the attempts under ``<output>/journal``, or a single run's subfolder, as ``task_runs`` rows."""
    schema = f"{SOURCE_TABLES['task_runs'].columns}, first_day date, data_day date"
    return spark.read.schema(schema).json(journal_path, recursiveFileLookup=True)


class Run:
    """A single execution of one or more jobs, which may run in multiple threads.

    Use it as a context manager. On exit, the run's attempts are upserted into the ledger, logs and alert
    outbox, replacing earlier entries for the same execution date and task. The run's tables are stored in
    ``database`` if given. With ``outcomes_only``, the success log gets one entry per job instead of one
    per task and hospital.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        execution_date: datetime | None = None,
        retry: RetryPolicy = RETRY_ONCE,
        outcomes_only: bool = False,
        database: Database | None = None,
    ):
        self.spark = spark
        self.output = resolve_output_folder(spark, output)
        self.execution_date = execution_date or utc_now()
        self.retry = retry
        self.outcomes_only = outcomes_only
        self.database = database
        self._journal = unique_path(f"{self.output}/journal", "run")
        self._creating = Lock()
        self._has_tries = False
        self._has_faults = False

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, *_: object) -> None:
        if self._has_tries:
            self._publish()

    def table(self, spec: TableSpec) -> Table | DatabaseTable:
        if self.database:
            # Some databases create a schema implicitly with its first table, so lock to avoid a race condition.
            with self._creating:
                return DatabaseTable(self.spark, self.database, spec).create_if_absent()
        return Table(self.spark, self.output, spec)

    @contextmanager
    def task(self, attempt: TaskAttempt) -> Iterator[TaskAttempt]:
        """Write ``attempt`` to the journal when the block exits, recording and re-raising any exception."""
        try:
            yield attempt
        except Exception as error:
            attempt.error_text = f"{type(error).__name__}: {error}"
            raise
        finally:
            write_text_atomically(
                self.spark,
                f"{unique_path(self._journal, 'try')}.json",
                json.dumps(self._entry(attempt)),
            )
            self._has_tries = True
            has_mismatch = (
                attempt.task_id == "compare"
                and attempt.source_row != attempt.destination_row
            )
            if has_mismatch or attempt.error_text:
                self._has_faults = True
                logger.warning(
                    "Try %d of %s in %s failed",
                    attempt.try_number,
                    attempt.task_id,
                    attempt.dag_id,
                )

    def record_parts(self, attempt: TaskAttempt, counts: DataFrame) -> bool:
        """Write per-group row counts to the journal, set their totals on ``attempt`` and return whether all match.

        ``counts`` has a ``dag_id``, ``hospital_name``, ``source_row`` and ``destination_row`` for each group.
        """
        metadata = {
            name: F.lit(value)
            for name, value in self._entry(attempt).items()
            if name not in counts.columns
        }
        entries = counts.withColumns(metadata).withColumn(
            "try_id", F.xxhash64("try_id", "dag_id", "hospital_name")
        )
        observation = Observation()
        entries.observe(
            observation,
            F.expr("coalesce(sum(source_row), 0) AS source_row"),
            F.expr("coalesce(sum(destination_row), 0) AS destination_row"),
            F.expr(f"count_if({MISMATCHED}) AS mismatches"),
        ).write.json(unique_path(self._journal, "parts"))
        totals = observation.get
        attempt.source_row, attempt.destination_row = (
            totals["source_row"],
            totals["destination_row"],
        )
        if totals["mismatches"]:
            self._has_faults = True
        return not totals["mismatches"]

    def _entry(self, attempt: TaskAttempt) -> dict:
        retry_fields = {
            "retries": self.retry.retries,
            "retry_delay_s": int(self.retry.delay.total_seconds()),
        }
        entry = (
            asdict(attempt)
            | retry_fields
            | {"execution_date": self.execution_date, "ended_at": utc_now()}
        )
        return {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in entry.items()
        }

    def _publish(self) -> None:
        # A run has only a few attempts per job and hospital, so coalesce to add a single file to each table.
        attempts = read_journal(self.spark, self._journal).coalesce(1)
        outcomes = attempts.withColumn(
            "try_id", F.xxhash64(*RUN_KEY, "task_id", "hospital_name")
        )
        outcomes_to_log = (
            outcomes.where("task_id = 'compare'") if self.outcomes_only else outcomes
        )
        entries_by_table = {
            COUNT_LEDGER: build_ledger_entries(attempts, "first_day", "data_day"),
            # Deduplicate, because a restarted job reruns tasks that had already succeeded.
            logs.SUCCESS_LOG: logs.build_success_entries(outcomes_to_log).distinct(),
            logs.FAILURE_LOG: (
                logs.build_failure_entries(outcomes) if self._has_faults else None
            ),
            logs.ALERT_OUTBOX: (
                logs.build_alerts(outcomes) if self._has_faults else None
            ),
        }
        run_concurrently(
            self.spark,
            *(
                partial(self._load_shared, spec, df)
                for spec, df in entries_by_table.items()
            ),
        )

    def _load_shared(self, spec: TableSpec, df: DataFrame | None) -> None:
        """Create and upsert into a shared table, retrying whenever a concurrent run commits first."""
        while True:
            with suppress(FileExistsError):
                table = self.table(spec)
                return None if df is None else table.upsert(df)
