"""The hospital network's source tables and their declared schemas.

Timestamps have no time zone. They are UTC in ``profile_payloads``, ``task_runs`` and ``staged_lines``, and
local wall-clock time elsewhere. ``is_valid`` is a soft-delete flag where only 1 means valid. ``arrived_at``
is the time at which a row became visible to extraction; a record can arrive several times, as a duplicate or
as a corrected version.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.scope import FULL_SCOPE, Scope
from wardflow.sources.database import Database, DatabaseTable
from wardflow.sources.spec import TableSpec

Source = str | Database

SOURCE_TABLES = {
    spec.name: spec
    for spec in (
        TableSpec(
            "facilities", "facility_id bigint, facility_name string, is_valid int"
        ),
        TableSpec("payment_modes", "mode_id bigint, mode_name string, is_valid int"),
        TableSpec("lab_tests", "test_code bigint, test_name string, is_valid int"),
        TableSpec(
            "visits",
            "visit_no bigint, patient_id bigint, facility_id bigint, is_valid int, "
            "entered_at timestamp_ntz, arrived_at timestamp_ntz",
            period="entered_at",
        ),
        TableSpec(
            "prescriptions",
            "rx_no bigint, patient_id bigint, facility_id bigint, is_valid int, "
            "entered_at timestamp_ntz, is_autosave int, arrived_at timestamp_ntz",
            period="entered_at",
        ),
        TableSpec(
            "stays",
            "admission_no bigint, patient_id bigint, facility_id bigint, is_valid int, "
            "admitted_at timestamp_ntz, discharged_at timestamp_ntz, status_code int, "
            "arrived_at timestamp_ntz",
        ),
        TableSpec(
            "payments",
            "receipt_no bigint, patient_id bigint, facility_id bigint, is_valid int, "
            "paid_at timestamp_ntz, amount decimal(18,2), mode_id bigint, payment_status int, "
            "arrived_at timestamp_ntz",
            period="paid_at",
        ),
        TableSpec(
            "lab_orders",
            "requisition_no bigint, patient_id bigint, facility_id bigint, is_valid int, "
            "entered_at timestamp_ntz, test_code bigint, arrived_at timestamp_ntz",
            period="entered_at",
        ),
        TableSpec(
            "exchange_log",
            "log_id bigint, facility_id string, entered_at timestamp_ntz, api_key string, status string, "
            "request_body string, response_body string, is_valid int, arrived_at timestamp_ntz",
            period="entered_at",
        ),
        TableSpec(
            "profile_payloads",
            "response_id bigint, url string, fetched_at timestamp_ntz, http_status int, payload string",
        ),
        TableSpec(
            "task_runs",
            "try_id bigint, dag_id string, task_id string, execution_date timestamp_ntz, try_number int, "
            "started_at timestamp_ntz, ended_at timestamp_ntz, error_text string, retries int, "
            "retry_delay_s int, source_row bigint, destination_row bigint, hospital_name string",
        ),
        TableSpec(
            "staged_lines",
            "line_id bigint, dag_id string, execution_date timestamp_ntz, layout string, line_no int, "
            "line_text string",
        ),
    )
}


def read_source(
    spark: SparkSession, source: Source, name: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Read a source table with its declared schema, from ``<source>/<name>.parquet`` or a database.

    For fact tables, the period of ``scope`` is pushed down to the source as an event-time filter.
    """
    spec = SOURCE_TABLES[name]
    time_cols = ("admitted_at", "discharged_at") if name == "stays" else (spec.period,)
    period_scope = Scope(scope.start, scope.end) if any(time_cols) else FULL_SCOPE
    if isinstance(source, Database):
        return DatabaseTable(spark, source, spec).read(period_scope, *time_cols)
    return period_scope.select(
        spark.read.schema(spec.columns).parquet(f"{source}/{name}.parquet"), *time_cols
    )


def verify_schema(spark: SparkSession, source: Source, name: str) -> None:
    """Raise ValueError if a declared column is missing from the source table or has a different type."""
    if isinstance(source, Database):
        df = source.reader(spark).load(
            dbtable=source.qualified(name), preferTimestampNTZ=True
        )
    else:
        df = spark.read.parquet(f"{source}/{name}.parquet")
    actual_types = dict(df.dtypes)
    expected_types = {
        column.name: column.dataType.simpleString()
        for column in SOURCE_TABLES[name].schema
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')} instead of {data_type}"
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise ValueError(
            f"{name} differs from its declared schema: {'; '.join(mismatches)}"
        )
