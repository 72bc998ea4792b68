"""Nightly entry point, called once by the scheduler at local midnight."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.audit.run import RETRY_ONCE, RetryPolicy, Run
from wardflow.functions.times import LOCAL_OFFSET
from wardflow.plans import metric_jobs
from wardflow.plans.transfer import TransferJob, transfer
from wardflow.scope import Facilities, Scope
from wardflow.session import run_concurrently
from wardflow.sources.catalog import Source
from wardflow.sources.database import Database

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = pa.schema(
    {
        "job": pa.string(),
        "source_row": pa.int64(),
        "destination_row": pa.int64(),
        "matched": pa.bool_(),
        "measure_total": pa.decimal128(38, 2),
    }
)


@dataclass(frozen=True)
class DueJob:
    """A scheduled job, the scope to load and the measure column to sum for the run report."""

    job: TransferJob
    scope: Scope
    measure: str


def get_due_jobs(as_of: date, facilities: Facilities = None) -> list[DueJob]:
    """Return the jobs due on ``as_of``.

    These are the previous day's daily jobs, a full refresh of the visit history and, on the 1st, the
    previous month's visit averages.
    """
    previous_day = as_of - timedelta(days=1)
    daily_scope = Scope.day(previous_day, facilities)
    due_jobs = [
        DueJob(metric_jobs.DAILY_VISITS, daily_scope, "visit_count"),
        DueJob(metric_jobs.DAILY_PRESCRIPTIONS, daily_scope, "rx_count"),
        DueJob(metric_jobs.DAILY_ADMISSIONS_DISCHARGES, daily_scope, "admission_count"),
        DueJob(metric_jobs.DAILY_BILLING, daily_scope, "total_bill"),
        DueJob(metric_jobs.PRORATED_BILLING, daily_scope, "avg_bill"),
        DueJob(metric_jobs.DAILY_LAB_TESTS, daily_scope, "test_count"),
        DueJob(metric_jobs.DAILY_RECORDS_TOKENS, daily_scope, "record_count"),
        DueJob(metric_jobs.VISIT_HISTORY, Scope(facilities=facilities), "visit_count"),
    ]
    if as_of.day == 1:
        due_jobs.append(
            DueJob(
                metric_jobs.MONTHLY_AVG_VISITS,
                Scope.month(previous_day, facilities),
                "avg_visits",
            )
        )
    return due_jobs


def nightly_run(
    spark: SparkSession,
    source: Source,
    as_of: date,
    facilities: Facilities = None,
    output: str | None = None,
    database: Database | None = None,
    retry: RetryPolicy = RETRY_ONCE,
) -> DataFrame:
    """Run all metric jobs due on ``as_of`` concurrently and return a report with one row per job.

    A job that exhausts its retries is logged, triggers an alert and is reported as unmatched with null
    counts. The other jobs continue. Rerunning a date overwrites its rows and its ledger and log entries.
    """
    local_midnight_utc = datetime.combine(as_of, time.min) - LOCAL_OFFSET
    due_jobs = get_due_jobs(as_of, facilities)
    for due in due_jobs:
        due.job.check(due.scope)
    with Run(
        spark, output, local_midnight_utc, retry, outcomes_only=True, database=database
    ) as run:
        report_rows = run_concurrently(
            spark, *(partial(_run_and_report, run, due, source) for due in due_jobs)
        )
    return spark.createDataFrame(pa.Table.from_pylist(report_rows, _REPORT_SCHEMA))


def _run_and_report(run: Run, due: DueJob, source: Source) -> dict:
    try:
        result = transfer(run, due.job, source, due.scope)
    except Exception:
        logger.exception("%s has run out of retries", due.job.name)
        return {"job": due.job.name, "matched": False}
    return {
        "job": due.job.name,
        "source_row": result.source_row,
        "destination_row": result.destination_row,
        "matched": result.matched,
        "measure_total": Decimal(result.rows.agg(F.sum(due.measure)).first()[0] or 0),
    }
