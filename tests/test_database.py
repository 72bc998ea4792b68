"""Tests for database sources and sinks, using an embedded database that opens no network port."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    make_source_df,
    make_payload,
    make_profile,
    collect_sorted_rows,
)
from wardflow import Scope
from wardflow.audit.publishing import publish_run_audit
from wardflow.ingest.profiles import USERS, flatten_profiles
from wardflow.plans.metric_jobs import (
    DAILY_BILLING,
    DAILY_PRESCRIPTIONS,
    daily_billing,
    daily_prescriptions,
)
from wardflow.plans.nightly import nightly_run
from wardflow.sources.catalog import SOURCE_TABLES
from wardflow.sources.database import Database, DatabaseTable, create_embedded_database
from wardflow.sources.spec import TableSpec


@pytest.fixture
def database(spark):
    return create_embedded_database(spark)


def test_repeated_upload_does_not_duplicate_rows(spark, database, monkeypatch):
    original_upload = DatabaseTable._upload
    repeat_counts = iter([2, 1])

    def upload_repeatedly(*args):
        for _ in range(next(repeat_counts)):
            original_upload(*args)

    monkeypatch.setattr(DatabaseTable, "_upload", upload_repeatedly)
    visits_table = DatabaseTable(
        spark, database, SOURCE_TABLES["visits"]
    ).create_if_absent()
    visits_table.append(make_source_df(spark, "visits", [{}, {}, {}]))
    assert visits_table.count() == 3


def test_failed_load_leaves_table_unchanged(spark, database):
    counts_table = DatabaseTable(
        spark, database, TableSpec("other.counts", "total int NOT NULL")
    ).create_if_absent()
    counts_table.append(spark.sql("SELECT 1 AS total"))
    with pytest.raises(Exception, match="required column"):
        counts_table.replace(spark.sql("SELECT explode(array(2, NULL)) AS total"))
    assert collect_sorted_rows(counts_table.create_if_absent().read()) == [(1,)]


def test_database_hides_credentials_and_validates_table_names():
    # The JDBC URL and password are fake test values.
    database = Database(
        "jdbc:postgresql://db.example.invalid/x", {"password": "made-up-password"}
    )
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError, match="plain table name"):
        database.qualified("visits; DROP TABLE visits")


def test_nightly_run_writes_ledger_and_logs_to_database_idempotently(
    spark, source, database
):
    source_dir = source(prescriptions=[{}])
    for _ in range(2):
        nightly_run(spark, source_dir, date(2024, 1, 16), database=database)

    def count_rows(table_expr):
        return (
            database.query(
                spark, f"SELECT count(*) AS n FROM hospital.{table_expr}", "n int"
            )
            .first()
            .n
        )

    assert [
        count_rows(table)
        for table in ("count_ledger", "success_log", "failure_log", "alert_outbox")
    ] == [8, 8, 0, 0]
    assert (
        count_rows(
            """count_ledger WHERE "data_day" = '2024-01-15' AND "destination_row" = 1"""
        )
        == 1
    )


def test_per_facility_loads_preserve_daily_total(spark, source, database):
    source_dir = source(
        prescriptions=[
            {},
            {"facility_id": 2},
            {"facility_id": 2, "entered_at": "2024-01-16"},
        ]
    )
    for facility_id in (1, 2):
        daily_prescriptions(
            spark, source_dir, Scope(facilities=(facility_id,)), database=database
        )
    stored_df = DatabaseTable(spark, database, DAILY_PRESCRIPTIONS.destination).read()
    assert collect_sorted_rows(stored_df, "facility_id", "source_row_count") == [
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_users_load_to_database_and_external_inserts_get_default_timestamp(
    spark, source, database, output
):
    source_dir = source(profile_payloads=[{"payload": make_payload(make_profile())}])
    for _ in range(2):
        flatten_profiles(spark, source_dir, output, database)
    with database.transaction(spark) as statement:
        statement.execute(
            "INSERT INTO hospital.users VALUES (1, '', '', '', 'other', '', '', DEFAULT)"
        )
    timestamped_df = (
        DatabaseTable(spark, database, USERS).read().where("date_time IS NOT NULL")
    )
    assert collect_sorted_rows(timestamped_df, "username") == [("asha",), ("other",)]


def test_publishes_run_audit_to_database(spark, odd_source, database):
    publish_run_audit(spark, odd_source, database=database)
    assert_matches_sql(
        publish_run_audit(spark, odd_source, database=database),
        odd_source,
        "publish_run_audit",
    )


def test_exists_requires_matching_table_name_and_schema(spark, database):
    def make_table(name):
        return DatabaseTable(spark, database, TableSpec(name, "total int"))

    make_table("dayXcounts").create_if_absent()
    assert [
        make_table(name).exists()
        for name in ("dayxcounts", "day_counts", "other.dayXcounts")
    ] == [True, False, False]
