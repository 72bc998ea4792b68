"""Publish the count ledger, success log and failure log as destination tables for operators to query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.audit.ledger import (
    COUNT_LEDGER,
    build_nightly_ledger_entries,
    classify_count_outcome,
)
from wardflow.audit.logs import (
    FAILURE_LOG,
    SUCCESS_LOG,
    build_failure_entries,
    build_success_entries,
)
from wardflow.audit.tries import RUN_KEY
from wardflow.operators.records import union_by_name
from wardflow.session import run_concurrently
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.database import Database, DatabaseTable
from wardflow.sources.named_tables import (
    CatalogTable,
    get_or_create_table,
    update_where,
)
from wardflow.sources.scratch import checkpoint_to_storage, resolve_output_folder


def upsert_ledger_counts(
    ledger: DatabaseTable | CatalogTable, entries: DataFrame
) -> None:
    """Insert new runs with their extracted row count, then update every run whose counts have changed."""
    ledger.append(
        ledger.lacking(entries)
        .drop("destination_row")
        .withColumn("outcome", F.lit("incomplete"))
    )
    updates = entries.selectExpr(
        *RUN_KEY, "source_row AS extracted", "destination_row AS loaded"
    )
    extracted = F.col("extracted")
    loaded = F.col("loaded")
    values = {
        "source_row": extracted,
        "destination_row": loaded,
        "outcome": classify_count_outcome(extracted, loaded),
    }
    update_where(
        ledger,
        "NOT (source_row <=> extracted AND destination_row <=> loaded)",
        values,
        using=updates,
    )


def summarize_run_states(
    ledger: DataFrame, successes: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return the ledger entry, log entry counts and last error for each run in any of the three tables."""
    ledger_columns = ["data_day", "source_row", "destination_row", "outcome"]
    audit_entries = union_by_name(
        ledger.select(*RUN_KEY, *ledger_columns),
        successes.selectExpr(*RUN_KEY, "true AS success"),
        failures.selectExpr(*RUN_KEY, "struct(try_id, error_message) AS failure"),
    )
    return audit_entries.groupBy(*RUN_KEY).agg(
        *(F.max(name).alias(name) for name in ledger_columns),
        F.count("success").alias("successes"),
        F.count("failure").alias("failures"),
        F.max("failure")["error_message"].alias("last_error"),
    )


def publish_run_audit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Update the count_ledger, success_log and failure_log tables and return the state of each run.

    The tables are stored in ``database`` if given, otherwise in the session catalog's ``schema``.
    Publishing is idempotent.
    """
    task_runs, output = read_source(spark, source, "task_runs"), resolve_output_folder(
        spark, output
    )
    specs = COUNT_LEDGER, SUCCESS_LOG, FAILURE_LOG
    ledger, success_log, failure_log = (
        get_or_create_table(spark, spec, output, database, schema) for spec in specs
    )
    run_concurrently(
        spark,
        lambda: upsert_ledger_counts(
            ledger, checkpoint_to_storage(build_nightly_ledger_entries(task_runs))
        ),
        lambda: success_log.append(
            success_log.lacking(build_success_entries(task_runs))
        ),
        lambda: failure_log.append(
            failure_log.lacking(build_failure_entries(task_runs))
        ),
    )
    return summarize_run_states(ledger.read(), success_log.read(), failure_log.read())
