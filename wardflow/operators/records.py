"""Filter and deduplicate feeds in which records are redelivered, corrected and cancelled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.skew import lookup_join
from wardflow.sources.scratch import checkpoint_to_storage


def drop_incomplete_rows(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``."""
    return (
        df.where(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
        if required_cols
        else df
    )


def filter_valid_rows(df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows that are not soft-deleted and have no nulls in ``required_cols``."""
    return drop_incomplete_rows(df.where("is_valid = 1"), *required_cols)


def arrived_same_day(time_col: str) -> Column:
    """Check whether a row arrived in time for the midnight load at the end of its ``time_col`` date."""
    return F.expr(f"to_date(arrived_at) <= to_date({time_col})")


def version_struct(df: DataFrame, *keys: str) -> Column:
    """Build a struct of the non-key columns that sorts by ``arrived_at``, then by the other columns, nulls first."""
    return F.struct(
        "arrived_at",
        *(name for name in df.columns if name not in (*keys, "arrived_at")),
    )


def get_latest_versions(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row per non-null key by ``version_struct``. Duplicates are combined before the shuffle."""
    latest = (
        drop_incomplete_rows(df, *keys)
        .groupBy(*keys)
        .agg(F.max(version_struct(df, *keys)).alias("latest"))
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def with_cancelled_flag(df: DataFrame, feed: DataFrame, key_col: str) -> DataFrame:
    """Add ``cancelled``, which is true if any row in ``feed`` with the same key has ``is_valid = 0``."""
    cancellations = checkpoint_to_storage(
        feed.where("is_valid = 0").selectExpr(key_col, "true AS cancelled").distinct()
    )
    return lookup_join(df, cancellations, [key_col], "left").fillna(
        {"cancelled": False}
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
