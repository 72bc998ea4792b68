"""Success log, failure log and alert outbox, all derived from task attempts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.audit.tries import (
    MISMATCH_MESSAGE,
    NEEDS_ATTENTION,
    RUN_COLUMNS,
    SUCCEEDED,
)
from wardflow.functions.times import (
    UTC_OFFSET_TEXT,
    format_duration,
    format_iso_timestamp,
)
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table


def _log_table_spec(name: str, message_columns: str) -> TableSpec:
    columns = f"try_id bigint, task_id string, {RUN_COLUMNS}, {message_columns}, hospital_name string"
    return TableSpec(
        name, columns, key=("try_id", "execution_date"), period="execution_date"
    )


SUCCESS_LOG = _log_table_spec("success_log", "success_message string")
FAILURE_LOG = _log_table_spec("failure_log", "error_message string, retry_count int")
ALERT_OUTBOX = _log_table_spec("alert_outbox", "subject string, body string")

# Operators' searches and email filters depend on this exact wording.
_SUCCESS_MESSAGE = "Task %s in DAG %s succeeded on %s."
_ALERT_SUBJECT = "Alert: Task Failure or Row Mismatch in %s"


def _format_run_time() -> Column:
    return format_iso_timestamp("execution_date", UTC_OFFSET_TEXT)


def _error_message() -> Column:
    return F.coalesce("error_text", F.lit(MISMATCH_MESSAGE))


def build_success_entries(task_runs_df: DataFrame) -> DataFrame:
    """Build a log entry for each error-free attempt. Comparison tasks must also have matching counts."""
    message = F.format_string(_SUCCESS_MESSAGE, "task_id", "dag_id", _format_run_time())
    return (
        task_runs_df.where(SUCCEEDED)
        .withColumn("success_message", message)
        .select(SUCCESS_LOG.schema.names)
    )


def build_failure_entries(task_runs_df: DataFrame) -> DataFrame:
    """Build a log entry per count mismatch or error with no retries left. ``retry_count`` is the retry limit."""
    error_columns = {"error_message": _error_message(), "retry_count": F.col("retries")}
    return (
        task_runs_df.where(NEEDS_ATTENTION)
        .withColumns(error_columns)
        .select(FAILURE_LOG.schema.names)
    )


def build_alerts(task_runs_df: DataFrame) -> DataFrame:
    """Build an alert subject and HTML body for each failure reported by ``build_failure_entries``."""

    def format_line(label: str, value: Column) -> Column:
        return F.concat(
            F.lit(f"<br>{label}: "),
            F.coalesce(value.cast("string"), F.lit("None")),
            F.lit("</br>"),
        )

    has_counts = F.coalesce("source_row", "destination_row").isNotNull()
    body = F.concat_ws(
        "\n",
        format_line("Task ID", F.col("task_id")),
        format_line("DAG ID", F.col("dag_id")),
        format_line("Execution Date", _format_run_time()),
        format_line("Retries", F.col("retries")),
        format_line("Delay between retry", format_duration("retry_delay_s")),
        format_line("Error", _error_message()),
        F.when(has_counts, format_line("Source Row Count", F.col("source_row"))),
        F.when(
            has_counts, format_line("Destination Row Count", F.col("destination_row"))
        ),
    )
    alert_columns = {"subject": F.format_string(_ALERT_SUBJECT, "dag_id"), "body": body}
    return (
        task_runs_df.where(NEEDS_ATTENTION)
        .withColumns(alert_columns)
        .select(ALERT_OUTBOX.schema.names)
    )


def _append_idempotent(
    entries_df: DataFrame, spec: TableSpec, output: str | None
) -> DataFrame:
    spark = entries_df.sparkSession
    table = Table(spark, resolve_output_folder(spark, output), spec)
    table.append(table.lacking(entries_df))
    return table.read()


def success_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Idempotently append successful task attempts to the success log and return the log."""
    return _append_idempotent(
        build_success_entries(read_source(spark, source, "task_runs")),
        SUCCESS_LOG,
        output,
    )


def failure_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Idempotently append terminal failures and count mismatches to the failure log and return the log."""
    return _append_idempotent(
        build_failure_entries(read_source(spark, source, "task_runs")),
        FAILURE_LOG,
        output,
    )


def alert_outbox(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Idempotently append alerts for terminal failures and count mismatches to the outbox without sending them."""
    outbox_df = _append_idempotent(
        build_alerts(read_source(spark, source, "task_runs")), ALERT_OUTBOX, output
    )
    return outbox_df.select("try_id", "dag_id", "subject", "body")
