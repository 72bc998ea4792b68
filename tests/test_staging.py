"""Tests for CSV staging and shared scratch storage."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import from_arrow, sort_rows, collect_sorted_rows
from wardflow.sources.files import unique_path
from wardflow.sources.scratch import (
    checkpoint_to_storage,
    resolve_output_folder,
    get_shared_folder,
)
from wardflow.sources.staging import read_staged, staging_folder, write_staged

SCHEMA = pa.schema(
    {"text": pa.string(), "time": pa.timestamp("us"), "amount": pa.decimal128(18, 2)}
)
ROW_STRATEGY = st.tuples(
    st.none() | st.text() | st.text('%0AD5C\\N",\r\n\0\ufeff #'),
    st.none() | st.datetimes(),
    st.none() | st.decimals("-9999999999999999.99", "9999999999999999.99", places=2),
)
DAYLIGHT_SAVING_GAP = datetime(2024, 3, 10, 2, 30, 0, 1)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(ROW_STRATEGY, min_size=20), header=st.booleans())
@example(
    rows=[
        (text, DAYLIGHT_SAVING_GAP, None)
        for text in [*EDGE_CASE_TEXTS, "text", "x" * 200_000]
    ],
    header=True,
)
@example(
    rows=[("\ufeffmark", None, None), (None, None, None), (None, None, None)],
    header=False,
)
def test_staging_round_trip_preserves_values(spark, rows, header):
    df = from_arrow(
        spark, pa.table([list(column) for column in zip(*rows)], schema=SCHEMA)
    )
    folder = unique_path(get_shared_folder(spark), "staged")
    assert write_staged(df, folder, header) == len(rows)
    assert collect_sorted_rows(
        read_staged(spark, folder, df.schema, header)
    ) == sort_rows(rows)


# The malformed lines and the password they contain are synthetic test data.
@pytest.mark.parametrize(
    "line", ["made-up-password,x", "made-up-password", "made-up-password,1,2"]
)
def test_malformed_record_fails_load_without_leaking_contents(spark, tmp_path, line):
    (tmp_path / "part.csv").write_text(f"sound,1\n{line}\n")
    schema = spark.sql("SELECT '' AS text, 0 AS number").schema
    with pytest.raises(Exception, match="Malformed record") as exc_info:
        read_staged(spark, str(tmp_path), schema, header=False).collect()
    assert "made-up-password" not in str(exc_info.value)


def test_staging_files_are_retained_only_on_failure(spark, output):
    with staging_folder(spark, output, "job") as success_folder:
        write_staged(spark.range(1), success_folder)
    with pytest.raises(ZeroDivisionError), staging_folder(
        spark, output, "job"
    ) as failure_folder:
        write_staged(spark.range(1), failure_folder)
        raise ZeroDivisionError
    assert list(Path(output, "staging").iterdir()) == [Path(failure_folder)]


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    shared_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    checkpointed_df = checkpoint_to_storage(spark.range(3))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(resolve_output_folder(spark, None)).parent == shared_folder


def test_cluster_does_not_fall_back_to_local_folder():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
