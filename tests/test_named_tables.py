"""Test tables queryable by name in SQL and the jobs that maintain them. All people and passwords are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    crash_before_publishing,
    make_payload,
    make_profile,
    collect_sorted_rows,
)
from wardflow.audit.publishing import publish_run_audit
from wardflow.ingest.polling import REJECTED_REQUESTS, poll_and_load
from wardflow.sources.database import create_embedded_database
from wardflow.sources.named_tables import (
    default_schema,
    get_or_create_table,
    update_where,
)
from wardflow.sources.spec import TableSpec, utc_now
from wardflow.sources.table import Table, read_table

STOCK = TableSpec("stock", "item string, units int", key=("item",))


@pytest.mark.parametrize("kind", ["files", "catalog", "database"])
def test_update_where_changes_only_matching_rows(spark, output, kind):
    database = create_embedded_database(spark) if kind == "database" else None
    table = (
        Table(spark, output, STOCK)
        if kind == "files"
        else get_or_create_table(spark, STOCK, output, database)
    )
    table.append(
        spark.sql("VALUES ('a', 1), ('a ', 5), ('b', NULL) AS stock(item, units)")
    )
    assert update_where(table, "units < 3", {"units": F.col("units") + 10}) == 1
    assert collect_sorted_rows(table.read()) == [("a", 11), ("a ", 5), ("b", None)]
    with pytest.raises(ValueError, match="other columns"):
        update_where(table, "true", {"item": F.lit("c")})


def test_run_audit_updates_incomplete_run_and_registers_tables_in_new_schema(
    spark, source, output
):
    export_task = {"try_id": 1, "source_row": 5}
    compare_task = {
        "try_id": 2,
        "task_id": "compare",
        "source_row": 5,
        "destination_row": 4,
    }
    ledger_sql = f"SELECT data_day, source_row, destination_row, outcome FROM {default_schema(output)}.count_ledger"
    publish_run_audit(spark, source(task_runs=[export_task]), output)
    assert collect_sorted_rows(spark.sql(ledger_sql)) == [
        (date(2024, 1, 14), 5, None, "incomplete")
    ]
    publish_run_audit(spark, source(task_runs=[export_task, compare_task]), output)
    assert collect_sorted_rows(spark.sql(ledger_sql)) == [
        (date(2024, 1, 14), 5, 4, "mismatched")
    ]

    audit_df = publish_run_audit(spark, source(), output, schema="found_again")
    assert collect_sorted_rows(audit_df, "outcome", "successes", "failures") == [
        ("mismatched", 1, 1)
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT try_id FROM found_again.failure_log")
    ) == [(2,)]


def test_interrupted_poll_resumes_and_retries_only_failed_requests(spark, output):
    bodies = {
        "quick": make_payload(make_profile()),
        "slow": make_payload(make_profile()),
        "broken": "{",
    }

    def send(request):
        is_available = request["url"] in bodies and (request["url"] == "slow") == (
            request["earlier_calls"] > 0
        )
        return (200, bodies[request["url"]]) if is_available else (503, None)

    requests_df = spark.sql(
        "SELECT explode(array('quick', 'slow', 'broken', 'away')) AS url"
    )
    with crash_before_publishing(REJECTED_REQUESTS, version=1):
        poll_and_load(requests_df, send, output)
    assert collect_sorted_rows(
        poll_and_load(requests_df, send, output),
        "url",
        "calls",
        "fetched_in_run",
        "outcome",
        "username",
    ) == [
        ("away", 4, None, "unreachable", None),
        ("broken", 1, 1, "rejected", None),
        ("quick", 1, 1, "loaded", "asha"),
        ("slow", 3, 2, "loaded", "asha"),
    ]
    assert collect_sorted_rows(
        read_table(spark, output, REJECTED_REQUESTS.name), "reject_reason"
    ) == [("malformed",)]

    users = f"{default_schema(output)}.requested_users"
    spark.sql(f"INSERT INTO {users} (url) VALUES ('by another writer')")
    timestamps = [
        timestamp
        for (timestamp,) in collect_sorted_rows(
            spark.sql(f"SELECT date_time FROM {users}")
        )
    ]
    assert len(set(timestamps)) == 3
    assert all(
        timedelta(0) < utc_now() - timestamp < timedelta(minutes=30)
        for timestamp in timestamps
    )
