"""Tests for destination tables: write validation and atomic loads."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial
from threading import Barrier

import pytest

from tests.support import crash_before_publishing, collect_sorted_rows
from wardflow import Scope
from wardflow.session import run_concurrently
from wardflow.sources import files
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table, read_table

COUNTS = TableSpec(
    "counts",
    "facility_id bigint, day date, total int NOT NULL",
    ("facility_id", "day"),
    "day",
)
JAN_1 = date(2024, 1, 1)
JAN_2 = date(2024, 1, 2)
FEB_1 = date(2024, 2, 1)
INITIAL_ROWS = [
    (None, None, 1),
    (1, JAN_1, 1),
    (1, JAN_2, 1),
    (1, FEB_1, 1),
    (2, JAN_2, 1),
]


@pytest.fixture
def rows(spark):
    def make_df(*records):
        literals = (
            ", ".join("NULL" if value is None else f"'{value}'" for value in row)
            for row in records
        )
        raw_df = spark.sql(f"VALUES ({'), ('.join(literals)})")
        return raw_df.selectExpr(
            "bigint(col1) AS facility_id", "date(col2) AS day", "int(col3) AS total"
        )

    return make_df


@pytest.fixture
def table(spark, output, rows):
    table = Table(spark, output, COUNTS)
    table.append(rows(*INITIAL_ROWS))
    return table


def test_reopening_table_preserves_rows(spark, output, table):
    assert collect_sorted_rows(Table(spark, output, COUNTS).read()) == INITIAL_ROWS
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, output, replace(COUNTS, columns="facility_id string, day date"))


def test_reads_table_by_name(spark, output, table):
    assert collect_sorted_rows(read_table(spark, output, "counts")) == INITIAL_ROWS
    with pytest.raises(FileNotFoundError):
        read_table(spark, output, "misspelt")


def test_columns_are_resolved_by_name(spark, output):
    table = Table(spark, output, COUNTS)
    table.append(spark.sql("SELECT '3' AS total, 'unused' AS note, 7 AS facility_id"))
    assert collect_sorted_rows(table.read()) == [(7, None, 3)]


def test_null_in_required_column_fails_entire_load(spark, output, table, rows):
    with pytest.raises(Exception, match="required column counts.total"):
        table.replace(rows((3, JAN_1, 5), (4, JAN_1, None)))
    assert collect_sorted_rows(Table(spark, output, COUNTS).read()) == INITIAL_ROWS


def test_replace_with_empty_input_clears_scope_without_rewriting_other_partitions(
    table, rows
):
    february_files = table.read(Scope.month(FEB_1)).inputFiles()
    table.replace(rows((1, JAN_2, 9)).limit(0), Scope(JAN_2, FEB_1))
    assert collect_sorted_rows(table.read()) == [
        (None, None, 1),
        (1, JAN_1, 1),
        (1, FEB_1, 1),
    ]
    assert table.read(Scope.month(FEB_1)).inputFiles() == february_files


def test_replace_preserves_other_facilities(table, rows):
    table.replace(rows((1, JAN_2, 9)), Scope(facilities=(1,)))
    assert collect_sorted_rows(table.read()) == [
        (None, None, 1),
        (1, JAN_2, 9),
        (2, JAN_2, 1),
    ]


def test_replace_rejects_rows_outside_scope(table, rows):
    with pytest.raises(Exception, match="outside the period"):
        table.replace(rows((1, FEB_1, 9)), Scope.month(JAN_1))


def test_upsert_inserts_updates_and_deletes_with_null_safe_keys(table, rows):
    table.upsert(
        rows((None, None, 5), (1, JAN_2, 0), (3, FEB_1, 7)), deleted="total = 0"
    )
    assert collect_sorted_rows(table.read()) == [
        (None, None, 5),
        (1, JAN_1, 1),
        (1, FEB_1, 1),
        (2, JAN_2, 1),
        (3, FEB_1, 7),
    ]


def test_upsert_moves_key_between_partitions(spark, output, rows):
    table = Table(spark, output, replace(COUNTS, key=("facility_id",)))
    table.upsert(rows((1, JAN_1, 1), (2, FEB_1, 1)))
    table.upsert(rows((1, FEB_1, 2)))
    assert collect_sorted_rows(table.read()) == [(1, FEB_1, 2), (2, FEB_1, 1)]


def test_key_lookup_prunes_unrelated_partitions(table, rows):
    new_df = table.lacking(rows((None, None, 5), (1, FEB_1, 5), (2, FEB_1, 5)))
    assert collect_sorted_rows(new_df) == [(2, FEB_1, 5)]
    assert not any("=202401" in path for path in new_df.inputFiles())


def test_batch_is_applied_exactly_once_after_crash_and_replay(
    spark, output, table, rows
):
    batch_df = rows((3, JAN_1, 1))
    with crash_before_publishing(COUNTS, version=2):
        table.append(batch_df, position=0)
    assert collect_sorted_rows(Table(spark, output, COUNTS).read()) == INITIAL_ROWS
    for _ in range(2):
        Table(spark, output, COUNTS).append(batch_df, position=0)
    assert collect_sorted_rows(Table(spark, output, COUNTS).read()) == [
        *INITIAL_ROWS,
        (3, JAN_1, 1),
    ]


def test_stale_writer_cannot_commit(spark, output, table, rows):
    Table(spark, output, COUNTS).append(rows((3, JAN_1, 1)))
    with pytest.raises(FileExistsError):
        table.append(rows((4, JAN_1, 1)))


def test_exactly_one_concurrent_move_to_same_path_succeeds(spark, tmp_path):
    def try_move(trial, writer_id):
        files.write_text(
            spark, f"{tmp_path}/draft-{trial}-{writer_id}/owner", writer_id
        )
        barrier.wait()
        with suppress(FileExistsError):
            files.move(
                spark, f"{tmp_path}/draft-{trial}-{writer_id}", f"{tmp_path}/{trial}"
            )
            return writer_id

    barrier = Barrier(4)
    for trial in range(20):
        winners = filter(
            None,
            run_concurrently(
                spark, *(partial(try_move, trial, writer_id) for writer_id in "abcd")
            ),
        )
        assert list(winners) == [files.read_text(spark, f"{tmp_path}/{trial}/owner")]


def test_compaction_preserves_rows_and_reports_superseded_folders(table, rows):
    table.append(rows((3, JAN_1, 1)))
    table.compact(Scope.month(JAN_1))
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (3, JAN_1, 1)]
    assert len(table.read(Scope.month(JAN_1)).inputFiles()) == 1
    assert [folder.rpartition("=")[2] for folder in table.superseded_folders()] == [
        "202401",
        "202401",
    ]


def test_key_lookup_with_few_late_rows_skips_most_history(spark, output):
    spec = TableSpec(
        "history", "number bigint, at timestamp_ntz", ("number", "at"), "at"
    )
    select_exprs = [
        "id AS number",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 5 SECONDS AS at",
    ]
    history = Table(spark, output, spec)
    history.append(spark.range(1_000_000).repartition(5).selectExpr(*select_exprs))
    assert len(history.read().inputFiles()) == 2

    batch_df = spark.sql(
        "SELECT explode(array(7, 400000, 999998, 999999, 1000000)) AS id"
    ).selectExpr(*select_exprs)
    assert collect_sorted_rows(history.lacking(batch_df), "number") == [(1_000_000,)]
    candidates_df = history._near(batch_df)
    candidates_df.collect()
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000


def test_small_appends_are_compacted_without_rewriting_large_files(spark, output):
    spec = TableSpec(
        "sums",
        "name bigint, total bigint",
        ("name",),
        fold=("struct(sum(total) AS total)",),
    )
    table = Table(spark, output, spec)
    table.append(spark.range(20_000).selectExpr("id AS name", "1 AS total"))
    large_files = set(table.read().inputFiles())
    for _ in range(16):
        table.append(spark.sql("SELECT 5 AS name, 1 AS total"))
    assert large_files < set(table.read().inputFiles())
    assert len(table.read().inputFiles()) == len(large_files) + 1
    assert collect_sorted_rows(
        read_table(spark, output, "sums").where("total > 1")
    ) == [(5, 17)]


def test_added_column_is_preserved_by_writers_using_old_schema(
    spark, output, table, rows
):
    evolved_spec = replace(COUNTS, columns=f"{COUNTS.columns}, note string")
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, output, evolved_spec)
    with pytest.raises(ValueError, match="optional"):
        table.add_columns("note string NOT NULL")
    original_files = table.read().inputFiles()
    for _ in range(2):
        table.add_columns("note string")
    assert table.read().inputFiles() == original_files

    Table(spark, output, evolved_spec).append(
        rows((3, JAN_1, 1)).selectExpr("'new' AS note", "*")
    )
    Table(spark, output, COUNTS).replace(rows((2, JAN_2, 9)), Scope(facilities=(2,)))
    expected = [(*row, None) for row in INITIAL_ROWS[:-1]] + [
        (2, JAN_2, 9, None),
        (3, JAN_1, 1, "new"),
    ]
    assert collect_sorted_rows(read_table(spark, output, "counts")) == expected
    with pytest.raises(Exception, match="required column"):
        Table(spark, output, evolved_spec).append(rows((4, JAN_1, None)))
