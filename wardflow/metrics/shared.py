"""Transformations shared by several metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.records import filter_valid_rows


def join_code_names(totals: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Inner join totals to the valid rows of a lookup table.

    Unmatched totals are dropped, and duplicate lookup keys produce duplicate rows. Facts are aggregated before
    the join to avoid skew from hot keys. Spark broadcasts the lookup table if its measured size is small enough.
    """
    return totals.join(filter_valid_rows(lookup).drop("is_valid"), join_key)


def with_period_row_count(df: DataFrame, period_col: str = "day") -> DataFrame:
    """Add ``source_row_count``, the number of rows per period, which is bounded by the lookup table sizes."""
    return df.withColumn(
        "source_row_count", F.count("*").over(Window.partitionBy(period_col))
    )
