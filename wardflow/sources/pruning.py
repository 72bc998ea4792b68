"""Build pushdown predicates from a batch's keys so that Parquet statistics can skip non-matching rows."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

# Number of equal-width buckets for integer keys, and maximum number of range predicates per column.
_CELLS, _MOST_RANGES = 4096, 24


def build_pruning_filter(
    df: DataFrame, key_field: StructField, time_field: StructField | None
) -> tuple[list[date | None], Column]:
    """Return the distinct dates in ``time_field`` and a selective predicate that matches every row of ``df``.

    A batch typically contains consecutive new IDs plus a few late-arriving records from weeks ago. A single
    min/max range would span those weeks, so the ranges are split at the largest gaps.
    """
    column = f"`{key_field.name}`"
    days_expr = (
        f"collect_set(struct(to_date(`{time_field.name}`)))"
        if time_field
        else "array()"
    )
    min_key, max_key, days = df.selectExpr(
        f"string(min({column}))", f"string(max({column}))", days_expr
    ).first()
    if min_key is not None and isinstance(key_field.dataType, IntegralType):
        bucket = F.expr(f"{column} div {(int(max_key) - int(min_key)) // _CELLS + 1}")
        bounds = (
            df.where(f"{column} IS NOT NULL")
            .groupBy(bucket)
            .agg(F.min(column), F.max(column))
            .collect()
        )
        ranges = _merge_ranges(
            [(low, high) for _, low, high in bounds],
            apart=(int(max_key) - int(min_key)) // _CELLS + 1,
        )
        predicate = F.expr(
            " OR ".join(
                f"{column} >= {low} AND {column} <= {high}" for low, high in ranges
            )
        )
    else:
        predicate = F.col(column).between(
            F.lit(min_key).cast(key_field.dataType),
            F.lit(max_key).cast(key_field.dataType),
        )
    predicate |= F.isnull(column)
    days = [day for (day,) in days]
    return days, (
        predicate
        & _build_day_predicate(time_field, [day.toordinal() for day in days if day])
        if time_field
        else predicate
    )


def _build_day_predicate(
    time_field: StructField, day_ordinals: Sequence[int]
) -> Column:
    column = f"`{time_field.name}`"
    data_type = time_field.dataType.simpleString()
    range_predicates = (
        f"{column} >= CAST(DATE '{date.fromordinal(first_day)}' AS {data_type})"
        f" AND {column} < CAST(DATE '{date.fromordinal(last_day)}' + 1 AS {data_type})"
        for first_day, last_day in _merge_ranges(
            [(day, day) for day in day_ordinals], apart=1
        )
    )
    return F.expr(" OR ".join([*range_predicates, f"{column} IS NULL"]))


def _merge_ranges(
    ranges: Sequence[tuple[int, int]], apart: int
) -> list[tuple[int, int]]:
    """Merge disjoint ranges into at most ``_MOST_RANGES``, splitting at the largest gaps that exceed ``apart``."""
    ranges = sorted(ranges)
    gaps = sorted(
        (right[0] - left[1], index)
        for index, (left, right) in enumerate(pairwise(ranges), start=1)
    )
    splits = sorted(index for gap, index in gaps[1 - _MOST_RANGES :] if gap > apart)
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *splits, len(ranges)])
        if start < end
    ]
