"""Loading raw lines from upstream staging files into typed tables.

Lines with the same ``dag_id`` and ``execution_date`` belong to one file. Values are never trimmed or
repaired, and lines that were already loaded or rejected are not reprocessed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.audit.reconcile import CountMismatchError
from wardflow.audit.tries import RUN_KEY, RUN_COLUMNS
from wardflow.functions import delimited
from wardflow.functions.barrier import with_pushdown_barrier
from wardflow.ingest.profiles import PROFILE_COLUMNS, PROFILE_FIELDS
from wardflow.operators.records import union_by_name
from wardflow.operators.skew import lookup_join
from wardflow.session import run_concurrently
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import (
    cached,
    checkpoint_to_storage,
    resolve_output_folder,
)
from wardflow.sources.spec import LOAD_TIME, TableSpec
from wardflow.sources.table import Table


def _line_table_spec(name: str, value_columns: str) -> TableSpec:
    columns = (
        f"line_id bigint, {RUN_COLUMNS}, {value_columns}, {LOAD_TIME} timestamp_ntz"
    )
    return TableSpec(
        name, columns, key=("line_id", "execution_date"), period="execution_date"
    )


BILLING_COLUMNS = "day date NOT NULL, total_bill decimal(18,2), payment_mode string"
HISTORY_COLUMNS = "day timestamp_ntz NOT NULL, visit_count int NOT NULL"

BILLING = _line_table_spec("staged_billing", BILLING_COLUMNS)
BILLING_QUARANTINE = _line_table_spec(
    "staged_billing_quarantine", "line_no int, line_text string, reject_reason string"
)
USERS = _line_table_spec("staged_users", PROFILE_COLUMNS)
USERS_QUARANTINE = _line_table_spec(
    "staged_users_quarantine", "line_no int, reject_reason string"
)
HISTORY = _line_table_spec("staged_history", HISTORY_COLUMNS)
REJECTED_FILES = TableSpec(
    "refused_history_files",
    f"{RUN_COLUMNS}, line_count bigint, bad_lines bigint, first_bad_line int",
    key=RUN_KEY,
    period="execution_date",
)


def _with_csv_values(staged_lines: DataFrame, *names: str) -> DataFrame:
    """Add ``fields`` (null if the line's quoting is malformed) and the leading fields as named string columns."""
    lines = staged_lines.withColumn(
        "fields", delimited.split_csv_fields(F.col("line_text"))
    )
    return lines.withColumns(
        {
            name: delimited.get_csv_value(F.col("fields"), index)
            for index, name in enumerate(names)
        }
    )


def parse_billing(staged_lines: DataFrame) -> DataFrame:
    """Add ``day``, ``total_bill``, ``payment_mode`` and ``reject_reason`` to billing lines.

    Fields are read by position and any after the third are ignored. An empty amount is parsed as null.
    """
    typed = _with_csv_values(
        staged_lines, "date", "amount", "payment_mode"
    ).withColumns(
        {
            "day": delimited.parse_strict_date(F.col("date")),
            "total_bill": delimited.parse_strict_amount(F.col("amount")),
        }
    )
    reject_reason = (
        F.when(F.isnull("payment_mode"), "shape")
        .when(F.isnull("day"), "day")
        .when(F.expr("total_bill IS NULL AND amount != ''"), "total_bill")
    )
    validated = typed.withColumn("reject_reason", reject_reason).drop(
        "fields", "date", "amount"
    )
    return with_pushdown_barrier(
        validated, "day", "total_bill", "payment_mode", "reject_reason"
    )


def parse_counts(lines: DataFrame) -> DataFrame:
    """Add ``day``, ``visit_count`` and ``reject_reason`` to history lines, which must have exactly two fields."""
    typed = _with_csv_values(lines, "time", "visits").withColumns(
        {
            "day": delimited.parse_strict_timestamp(F.col("time")),
            "visit_count": delimited.parse_strict_int(F.col("visits")),
        }
    )
    reject_reason = (
        F.when(~F.array_size("fields").eqNullSafe(2), "shape")
        .when(F.isnull("day"), "day")
        .when(F.isnull("visit_count"), "visit_count")
    )
    validated = typed.withColumn("reject_reason", reject_reason).drop(
        "fields", "time", "visits"
    )
    return with_pushdown_barrier(validated, "day", "visit_count", "reject_reason")


def parse_history(staged_lines: DataFrame) -> DataFrame:
    """Parse the history lines into ``day``, ``visit_count`` and the validity flag ``good``."""
    validated = parse_counts(staged_lines.where("layout = 'history'"))
    return validated.selectExpr(
        "line_id",
        *RUN_KEY,
        "line_no",
        "day",
        "visit_count",
        "reject_reason IS NULL AS good",
    )


def parse_text(
    staged_lines: DataFrame, columns: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Parse unquoted delimited lines into ``columns``, all of which are required, and add ``reject_reason``."""
    lines = staged_lines.withColumn(
        "fields", delimited.split_text_fields(F.col("line_text"), delimiter)
    )
    values = {
        name: delimited.get_text_value(F.col("fields"), index)
        for index, name in enumerate(columns)
    }
    has_wrong_field_count = ~F.array_size("fields").eqNullSafe(len(columns))
    reject_reason = F.when(has_wrong_field_count, "shape").when(
        F.array_contains("fields", delimited.NULL_MARKER), "null_field"
    )
    return lines.withColumns({**values, "reject_reason": reject_reason}).drop("fields")


def load_or_quarantine(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    destination: Table,
    quarantine: Table,
) -> DataFrame:
    """Load or quarantine each new line, reconcile the row counts and return the union of both tables."""
    new_lines = quarantine.lacking(destination.lacking(lines))
    with cached(parse(new_lines)) as parsed:
        lines_read, *_ = run_concurrently(
            lines.sparkSession,
            new_lines.count,
            lambda: destination.append(parsed.where("reject_reason IS NULL")),
            lambda: quarantine.append(parsed.where("reject_reason IS NOT NULL")),
        )
    if (
        lines_written := union_by_name(
            destination.last_append(), quarantine.last_append()
        ).count()
    ) != lines_read:
        raise CountMismatchError(destination.spec.name, lines_read, lines_written)
    return union_by_name(destination.read(), quarantine.read())


def load_staged_billing(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load billing files, skipping the header line, and quarantine invalid lines with a reject reason."""
    output = resolve_output_folder(spark, output)
    lines = read_source(spark, source, "staged_lines").where(
        "layout = 'billing' AND line_no != 1"
    )
    tables = Table(spark, output, BILLING), Table(spark, output, BILLING_QUARANTINE)
    stored = load_or_quarantine(lines, parse_billing, *tables)
    return stored.select(
        "line_id", *RUN_KEY, "day", "total_bill", "payment_mode", "reject_reason"
    )


def bulk_load_text(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    columns: Sequence[str] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Load delimited profile lines into the users table, and quarantine invalid lines without their raw text.

    ``columns`` lists the fields in file order and defaults to the table's column order.
    """
    columns = columns or tuple(PROFILE_FIELDS)
    if sorted(columns) != sorted(PROFILE_FIELDS):
        raise ValueError(
            f"The column list has to name each of these once: {', '.join(PROFILE_FIELDS)}"
        )
    output = resolve_output_folder(spark, output)
    lines = read_source(spark, source, "staged_lines").where("layout = 'profiles'")
    tables = Table(spark, output, USERS), Table(spark, output, USERS_QUARANTINE)
    stored = load_or_quarantine(
        lines, lambda df: parse_text(df, columns, separator), *tables
    )
    return stored.select("line_id", *PROFILE_FIELDS, "reject_reason")


def bulk_load_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load each headerless history file only if all its lines are valid, and return statistics for every file."""
    output = resolve_output_folder(spark, output)
    history = Table(spark, output, HISTORY)
    reject_log = Table(spark, output, REJECTED_FILES)
    with cached(parse_history(read_source(spark, source, "staged_lines"))) as lines:
        file_stats = checkpoint_to_storage(
            lines.groupBy(*RUN_KEY).agg(
                F.count("*").alias("line_count"),
                F.expr("count_if(NOT good) AS bad_lines"),
                F.expr("min(line_no) FILTER (WHERE NOT good) AS first_bad_line"),
            )
        )
        rejected_files = file_stats.where("bad_lines > 0")
        accepted = history.lacking(
            lookup_join(
                lines.where("good"),
                rejected_files.select(*RUN_KEY),
                RUN_KEY,
                "left_anti",
            )
        )
        run_concurrently(
            spark,
            lambda: history.append(accepted),
            lambda: reject_log.upsert(rejected_files),
        )
    history_by_file = history.read().groupBy(*RUN_KEY)
    load_stats = history_by_file.agg(
        F.count("*").alias("loaded_rows"), F.sum("visit_count").alias("loaded_visits")
    )
    return file_stats.join(load_stats, list(RUN_KEY), "left").fillna(
        0, ["loaded_rows", "loaded_visits"]
    )
