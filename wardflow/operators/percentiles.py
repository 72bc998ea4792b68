"""Exact percentiles for groups that are too large for Spark's ``percentile``, which buffers each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.ordered import OrderedGroups, total
from wardflow.operators.skew import Skew


def with_group_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    skew: Skew | None = None,
) -> DataFrame:
    """Add ``place``, the row's zero-based position in its group by ``value_col``, and its maximum, ``last_place``."""
    row_count = total(F.lit(1))
    ranked = (
        OrderedGroups.of(df, keys, [value_col, id_col], skew)
        .before(place=row_count)
        .after(_later=row_count)
        .rows
    )
    ranked = ranked.fillna(0, ["place", "_later"])
    return ranked.withColumn("last_place", F.expr("place + _later")).drop("_later")


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate the output of ``with_group_positions`` to the linearly interpolated percentile at ``fraction``."""
    position = F.col("last_place") * fraction
    lower = F.max(F.when(F.col("place") <= F.floor(position), F.col(value_col))).cast(
        "double"
    )
    upper = F.max(F.when(F.col("place") <= F.ceil(position), F.col(value_col))).cast(
        "double"
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
