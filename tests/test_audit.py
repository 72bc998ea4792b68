"""Tests for audit side outputs and message formatting."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import make_source_df, collect_sorted_rows
from wardflow.audit.ledger import find_file_errors
from wardflow.audit.logs import build_alerts, build_success_entries
from wardflow.audit.quality import (
    MALFORMED_BODIES,
    MalformedBodiesError,
    exchange_body_audit,
    source_quality_report,
)
from wardflow.audit.reconcile import (
    RECOUNT_FAILURES,
    TOTAL_ALERTS,
    compare_totals,
    reconcile_counts,
)
from wardflow.metrics.exchange import LINK_CALL
from wardflow.sources.table import Table


def test_success_and_alert_message_format(spark):
    mismatch = {
        "task_id": "compare",
        "source_row": 3,
        "retries": 1,
        "retry_delay_s": 90_061,
    }
    attempts_df = make_source_df(
        spark, "task_runs", [{"execution_date": "2024-03-10 02:30:00.9"}, mismatch]
    )

    assert collect_sorted_rows(
        build_success_entries(attempts_df), "success_message"
    ) == [("Task export in DAG job succeeded on 2024-03-10T02:30:00+00:00.",)]
    [(subject, body)] = collect_sorted_rows(
        build_alerts(attempts_df), "subject", "body"
    )
    assert subject == "Alert: Task Failure or Row Mismatch in job"
    assert body.splitlines() == [
        "<br>Task ID: compare</br>",
        "<br>DAG ID: job</br>",
        "<br>Execution Date: 2024-01-14T18:30:00+00:00</br>",
        "<br>Retries: 1</br>",
        "<br>Delay between retry: 25:01:01</br>",
        "<br>Error: Row count mismatch detected.</br>",
        "<br>Source Row Count: 3</br>",
        "<br>Destination Row Count: None</br>",
    ]


def test_reconcile_counts_records_failures_for_late_and_cancelled_rows(
    spark, source, output
):
    cancelled = {"visit_no": 1, "facility_id": 3}
    visits = [
        {},
        {"facility_id": 2, "arrived_at": "2024-01-16 00:00"},
        cancelled,
        cancelled | {"is_valid": 0},
    ]
    assert reconcile_counts(spark, source(visits=visits), output).count() == 3
    failures_df = Table(spark, output, RECOUNT_FAILURES).read()
    assert collect_sorted_rows(
        failures_df, "facility_id", "source_row", "destination_row"
    ) == [(2, 1, 0), (3, 0, 1)]


def test_compare_totals_alerts_only_on_mismatched_days(spark, source, output):
    attempts = [{}, {"execution_date": "2024-01-14 18:29:59", "error_text": ""}]
    compare_totals(spark, source(task_runs=attempts, visits=[{}]), output)
    assert collect_sorted_rows(
        Table(spark, output, TOTAL_ALERTS).read(), "day", "left_total"
    ) == [(date(2024, 1, 14), 0)]


def test_find_file_errors_classifies_each_invalid_file(spark):
    header = ["day,total_bill,payment_mode"]
    line = ["2024-01-14,1,Cash"]
    files = {
        "sound": header + line * 2,
        "missing": [],
        "headerless": line * 2,
        "short": header + line,
        "doubled": header + line * 4,
        "long": header + line * 3,
        "unrecorded": header,
    }
    attempts = [
        {"dag_id": name, "source_row": 2} for name in files if name != "unrecorded"
    ]
    lines = [
        {"dag_id": name, "layout": "billing", "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    errors_df = find_file_errors(
        make_source_df(spark, "task_runs", attempts),
        make_source_df(spark, "staged_lines", lines),
    )
    assert dict(collect_sorted_rows(errors_df, "dag_id", "fault")) == {
        name: name for name in files if name != "sound"
    }


def test_strict_audit_fails_after_quarantining_malformed_bodies(spark, source, output):
    # The truncated response body is synthetic test data.
    call = {"facility_id": "1", "api_key": LINK_CALL}
    exchange_body_audit(
        spark,
        source(exchange_log=[call, call | {"response_body": "null"}]),
        output,
        strict=True,
    )
    with pytest.raises(MalformedBodiesError):
        exchange_body_audit(
            spark,
            source(exchange_log=[call | {"response_body": '{"a":'}]),
            output,
            strict=True,
        )
    assert collect_sorted_rows(
        Table(spark, output, MALFORMED_BODIES).read(), "body", "calls"
    ) == [('{"a":', 1)]


def test_quality_report_fails_on_schema_mismatch(spark, source):
    source_dir = source()
    pq.write_table(pa.table({"visit_no": ["1"]}), f"{source_dir}/visits.parquet")
    with pytest.raises(
        ValueError, match="visit_no is string instead of bigint; patient_id is missing"
    ):
        source_quality_report(spark, source_dir)
