"""Interval chaining and point-in-interval lookups that avoid a per-key cross join.

A span is the closed interval from ``start`` to ``end``. A null ``end`` means that it is open-ended.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import (
    interval_literal,
    microseconds_since,
    timestamp_literal,
)
from wardflow.operators.ordered import OrderedGroups, greatest, nearest_non_null
from wardflow.operators.records import union_by_name
from wardflow.operators.skew import Skew

_BITS_PER_LEVEL = 3


def _coalesce_open_end(end_col: str) -> Column:
    return F.coalesce(end_col, timestamp_literal(datetime.max))


def with_chain_start(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    skew: Skew | None = None,
) -> DataFrame:
    """Group each key's spans into chains (gaps and islands) and add ``chain_start``, the chain's earliest start.

    A span continues a chain if it starts at most ``max_gap`` after any earlier span in that chain ends.
    Identical rows may be deduplicated.
    """
    order = [
        start_col,
        *(name for name in spans.columns if name not in (*keys, start_col)),
    ]
    is_new_chain = F.col("_reach").isNull() | (
        F.col(start_col) - interval_literal(max_gap) > F.col("_reach")
    )
    new_chain_start = F.when(is_new_chain, F.col(start_col))
    chained = (
        OrderedGroups.of(spans, keys, order, skew, copies_matter=False)
        .before(_reach=greatest(_coalesce_open_end(end_col)))
        .before(_opened=nearest_non_null(new_chain_start))
        .rows
    )
    return chained.withColumn(
        "chain_start", F.coalesce(new_chain_start, "_opened")
    ).drop("_reach", "_opened")


def with_covering_span(instants: DataFrame, spans: DataFrame, skew: Skew) -> DataFrame:
    """Add the ``span_id`` of the latest-starting span with the same key that contains each timestamp.

    ``instants`` has one row per key and ``at``. ``spans`` has the keys, ``start``, ``end`` and ``span_id``.
    Ties on ``start`` are broken by the highest ``span_id``. The join keys come from ``skew``. Rows with no
    covering span are dropped.

    Time is binned into hierarchical grids, each eight times finer than the last. A span is indexed in the
    coarsest grid that splits it, so it occupies at most eight cells and touches a boundary of each. Within a
    cell, a timestamp is covered by spans that start by then and run to the cell's end, or run from the cell's
    start and end no earlier, so the lookup reduces to two running maxima. Each timestamp is looked up once
    per grid used by its key, regardless of how many spans overlap.
    """
    keys = list(skew.keys)
    span_cells = _split_into_cells(spans, keys)
    lookups = skew.join(instants, span_cells.select(*keys, "_grid").distinct())
    lookups = lookups.withColumn("_tick", _to_microseconds(F.col("at"))).withColumn(
        "_turn", F.lit(1)
    )
    events = union_by_name(
        span_cells, lookups.withColumn("_cell", F.expr("shiftright(_tick, _grid)"))
    )
    candidates = (
        OrderedGroups.of(
            events, [*keys, "_grid", "_cell"], ["_tick", "_turn", "_span"], skew
        )
        .before(_entered=greatest(F.expr("if(_turn = 0, _span, NULL)")))
        .after(_leaving=greatest(F.expr("if(_turn = 2, _span, NULL)")))
        .rows.where("_turn = 1 AND coalesce(_entered, _leaving) IS NOT NULL")
    )
    latest_span = F.max(F.greatest("_entered", "_leaving"))
    return candidates.groupBy(*instants.columns).agg(
        latest_span["span_id"].alias("span_id")
    )


def _to_microseconds(timestamp: Column) -> Column:
    return microseconds_since(datetime.min, timestamp)


def _split_into_cells(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per span and cell. ``_turn`` breaks timestamp ties: start (0), lookup (1), then end (2)."""
    bounds = spans.select(
        *keys,
        F.struct("start", "span_id").alias("_span"),
        _to_microseconds(F.col("start")).alias("first"),
        _to_microseconds(_coalesce_open_end("end")).alias("last"),
    ).where("first <= last")
    highest_differing_bit = F.length(F.bin(F.expr("first ^ last"))) - 1
    return (
        bounds.withColumn(
            "_grid", highest_differing_bit - highest_differing_bit % _BITS_PER_LEVEL
        )
        .withColumn(
            "_cell",
            F.expr(
                "explode(sequence(shiftright(first, _grid), shiftright(last, _grid)))"
            ),
        )
        .withColumn("_turn", F.expr("if(_cell = shiftright(last, _grid), 2, 0)"))
        .withColumn("_tick", F.expr("if(_turn = 0, first, last)"))
        .drop("first", "last")
    )
