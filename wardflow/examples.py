"""Example invocations of the jobs that take a date or a list, for data from November 2023 to April 2024.

Each example supplies the arguments that a scheduler would pass. Some also simulate a rerun or a crash to
show that neither changes the result. Production code calls the jobs directly, which have no such defaults.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.audit import ledger, publishing
from wardflow.incremental import billing
from wardflow.models import forecast, readmission
from wardflow.plans import backfill, metric_jobs, migration, nightly, reloads
from wardflow.reports import inpatients, visits
from wardflow.scope import Scope
from wardflow.sources.catalog import Source
from wardflow.sources.scratch import resolve_output_folder

HALF_YEAR = Scope(date(2023, 11, 1), date(2024, 5, 1))


def nightly_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the nightly jobs on a date when the monthly job is also due."""
    return nightly.nightly_run(spark, source, date(2024, 2, 1), output=output)


def visit_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the visit history twice, as on consecutive nights; the second load overwrites the first."""
    output = resolve_output_folder(spark, output)
    metric_jobs.visit_history(spark, source, output=output)
    return metric_jobs.visit_history(spark, source, output=output)


def publish_run_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the audit tables twice to show that publishing is idempotent."""
    output = resolve_output_folder(spark, output)
    publishing.publish_run_audit(spark, source, output)
    return publishing.publish_run_audit(spark, source, output)


def load_periods(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reload February through April twice on top of an initial load as of mid-March."""
    scope = Scope(date(2024, 2, 1), date(2024, 5, 1))
    return reloads.load_periods(
        spark, source, scope, output, first_load_at=datetime(2024, 3, 15), repeats=1
    )


def reload_facilities(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    return reloads.reload_facilities(spark, source, (41003, 41065), output)


def resume_backfill(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Simulate a crash in the third month of a backfill, then resume it."""
    return backfill.resume_backfill(spark, source, output, stop_after_loads=3)


def migrate_destination(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    return migration.migrate_destination(
        spark, source, Scope(date(2024, 2, 1), date(2024, 4, 1)), output
    )


def update_ledger_day(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    return ledger.update_ledger_day(spark, source, date(2024, 2, 1), output)


def restate_late_billing(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    return billing.restate_late_billing(spark, source, datetime(2024, 3, 1, 12), output)


def visit_trends(spark: SparkSession, source: Source) -> DataFrame:
    return visits.visit_trends(spark, source, HALF_YEAR)


def visit_volume_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    return visits.visit_volume_anomalies(spark, source, HALF_YEAR)


def bed_census(spark: SparkSession, source: Source) -> DataFrame:
    return inpatients.bed_census(spark, source, HALF_YEAR)


def forecast_daily_visits(spark: SparkSession, source: Source) -> DataFrame:
    return forecast.forecast_daily_visits(spark, source, date(2024, 4, 1))


def readmission_risk(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    return readmission.readmission_risk(spark, source, date(2024, 3, 1), output)
