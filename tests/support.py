"""Test helpers for building source data and comparing results."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from wardflow import examples
from wardflow.jobs import JOBS
from wardflow.operators.skew import MAX_BROADCAST_ROWS_SETTING, MIN_HOT_ROWS_SETTING
from wardflow.sources.catalog import SOURCE_TABLES
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table
from wardflow.sql_files import load_sql

# Force the large-table code paths on small inputs: hot keys are split and lookups use shuffle joins.
LARGE_TABLE_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "5",
    MAX_BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Map each job to a callable that needs only the sample tables: its example if it has one, otherwise the job itself.
SAMPLE_JOBS = {name: getattr(examples, name, job) for name, job in JOBS.items()}
# Jobs that read inputs other than the source tables.
OTHER_JOBS = {"poll_profiles", "poll_into_users", "load_folder", "discharges_at_source"}

NOON = "2024-01-15 12:00"

# Defaults for columns that a test omits. Record IDs auto-increment, and the remaining columns are null.
_DEFAULT_VALUES = {
    "patient_id": 1,
    "facility_id": 1,
    "is_valid": 1,
    "entered_at": NOON,
    "paid_at": NOON,
    "admitted_at": NOON,
    "arrived_at": NOON,
    "fetched_at": NOON,
    "is_autosave": 0,
    "status_code": 16,
    "amount": "10.00",
    "mode_id": 1,
    "payment_status": 1,
    "test_code": 1,
    "status": "1",
    "url": "https://profiles.example.invalid/",
    "http_status": 200,
    "dag_id": "job",
    "task_id": "export",
    "execution_date": "2024-01-14 18:30",
    "try_number": 1,
    "line_no": 2,
}
_numbers = count(1_000)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a source table from partial rows. Timestamps and decimals may be given as strings."""
    schema = to_arrow_schema(SOURCE_TABLES[table_name].schema)
    rows_with_defaults = [
        {schema.names[0]: next(_numbers), **_DEFAULT_VALUES, **row} for row in rows
    ]
    columns = {
        field.name: [
            _coerce_value(row.get(field.name), field.type) for row in rows_with_defaults
        ]
        for field in schema
    }
    return pa.table(columns, schema)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return (
        Decimal(value)
        if isinstance(value, str) and pa.types.is_decimal(data_type)
        else value
    )


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping timestamps timezone-naive (TIMESTAMP_NTZ)."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return from_arrow(spark, make_arrow_table(table_name, rows))


def write_source(source_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def make_profile(username: object = "asha", **overrides: object) -> dict:
    """Build one profile API result with synthetic personal details and a fake password."""
    return {
        "name": {"first": "Asha", "last": "Rao"},
        "location": {"country": "Nowhere"},
        "login": {"username": username, "password": "made-up-password"},
        "email": "asha@example.invalid",
        **overrides,
    }


def make_payload(*profiles: object) -> str:
    return json.dumps({"results": profiles})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def query(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a source directory."""
    with duckdb.connect() as connection:
        for table_path in Path(source_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql))


def query_rows(source_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in query(source_dir, sql).to_pylist()]


def assert_matches_sql(result_df: DataFrame, source_dir: str, job_name: str) -> None:
    """Assert that a job's column names, types and rows match its reference SQL query."""
    expected = query(source_dir, load_sql(job_name))
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_floating(field.type)
    ]
    expected_rows = [
        {
            name: pytest.approx(value, rel=1e-10) if isinstance(value, float) else value
            for name, value in row.items()
        }
        for row in expected.sort_by(sort_keys).to_pylist()
    ]
    assert actual.sort_by(sort_keys).to_pylist() == expected_rows


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crash_before_publishing(spec: TableSpec, version: int) -> Iterator[None]:
    """Inject a crash between writing and committing a table version, and assert that the block raises it."""
    original_save = Table._save

    def save_or_crash(table: Table, state: dict) -> None:
        if table.spec.name == spec.name and state["version"] == version:
            raise Crash("planned crash")
        original_save(table, state)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(Table, "_save", save_or_crash)
        yield
