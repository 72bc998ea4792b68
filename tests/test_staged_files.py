"""Test loading raw staged lines from external systems. The corrupted lines and the password are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_source_df, collect_sorted_rows
from wardflow.audit.reconcile import CountMismatchError
from wardflow.ingest import staged_files
from wardflow.ingest.staged_files import (
    bulk_load_history,
    bulk_load_text,
    load_staged_billing,
    parse_billing,
)
from wardflow.sources.table import Table


def make_staged_lines(layout, *lines, **file_metadata):
    return [
        {"layout": layout, "line_no": line_no, "line_text": line, **file_metadata}
        for line_no, line in enumerate(lines, 1)
    ]


def test_billing_line_gets_first_matching_reject_reason(spark):
    expected_reasons = {
        '2024-02-29 00:00:00,"-1.5","a ""b"", c",ignored': None,
        "2024-01-15,,": None,
        '2024-01-15,1,"' + '""x' * 50_000 + '"': None,
        'bad day,1,Cash,"open': "shape",
        '2024-01-15,1,"Cash" ': "shape",
        "2024-1-5,bad amount,Cash": "day",
        "2024-01-15\n,1,Cash": "day",
        "2024-01-15 00:00:01,1,Cash": "day",
        "2024-01-15,1.234,Cash": "total_bill",
        "2024-01-15,+1,Cash": "total_bill",
        "2024-01-15,१२,Cash": "total_bill",
    }
    parsed_df = parse_billing(
        make_source_df(
            spark, "staged_lines", make_staged_lines("billing", *expected_reasons)
        )
    )
    assert (
        dict(collect_sorted_rows(parsed_df, "line_text", "reject_reason"))
        == expected_reasons
    )
    values = collect_sorted_rows(
        parsed_df.where("line_no = 1"), "day", "total_bill", "payment_mode"
    )
    assert values == [(date(2024, 2, 29), Decimal("-1.5"), 'a "b", c')]


def test_invalid_billing_lines_are_quarantined_once_with_raw_text(
    spark, source, output
):
    source_dir = source(
        staged_lines=make_staged_lines(
            "billing",
            "day,total_bill,payment_mode",
            "2024-01-15,1,Cash",
            "2024-01-15,x,y",
        )
    )
    for _ in range(2):
        assert load_staged_billing(spark, source_dir, output).count() == 2
    quarantine_df = Table(spark, output, staged_files.BILLING_QUARANTINE).read()
    assert collect_sorted_rows(
        quarantine_df, "line_no", "line_text", "reject_reason"
    ) == [(3, "2024-01-15,x,y", "total_bill")]


def test_dropped_line_raises_count_mismatch(spark, output):
    raw_df = make_source_df(
        spark,
        "staged_lines",
        make_staged_lines("billing", "2024-01-15,1,Cash", "2024-01-16,1,Cash"),
    )
    tables = Table(spark, output, staged_files.BILLING), Table(
        spark, output, staged_files.BILLING_QUARANTINE
    )
    with pytest.raises(CountMismatchError):
        staged_files.load_or_quarantine(
            raw_df, lambda df: parse_billing(df.where("line_no = 1")), *tables
        )


def test_history_file_loads_atomically(spark, source, output):
    valid_line = "2024-01-15 00:00:00,3"
    lines = make_staged_lines(
        "history", valid_line, valid_line, dag_id="sound"
    ) + make_staged_lines("history", valid_line, "", None, dag_id="torn")
    source_dir = source(staged_lines=lines)
    for _ in range(2):
        report_df = bulk_load_history(spark, source_dir, output).drop("execution_date")
    assert collect_sorted_rows(report_df) == [
        ("sound", 2, 0, None, 2, 6),
        ("torn", 3, 2, 2, 0, 0),
    ]
    assert collect_sorted_rows(
        Table(spark, output, staged_files.REJECTED_FILES).read(), "dag_id"
    ) == [("torn",)]


def test_bulk_load_text_maps_fields_by_column_list(spark, source, output):
    source_dir = source(
        staged_lines=make_staged_lines(
            "profiles", 'a@example.invalid,made-up-password,asha,,"Rao",Asha'
        )
    )
    columns = ["email", "password", "username", "country", "lastname", "firstname"]
    users_df = bulk_load_text(spark, source_dir, output, columns)
    assert collect_sorted_rows(
        users_df, "firstname", "lastname", "country", "email"
    ) == [("Asha", '"Rao"', "", "a@example.invalid")]
    with pytest.raises(ValueError, match="column list"):
        bulk_load_text(spark, source_dir, output, columns[1:])
