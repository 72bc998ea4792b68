"""Optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns``, returning the same rows with those columns last.

    Catalyst pushes a filter down by inlining a column's definition at every reference, so a filter on
    parsed values repeats the parse many times. A filter cannot be pushed below the generator that
    produces its columns.
    """
    other_columns = (f"`{name}`" for name in df.columns if name not in columns)
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")
