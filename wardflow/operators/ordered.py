"""Skew-resistant window aggregates over preceding or following rows.

A window sends all rows of a key to one task, so a plain window is used only for non-hot keys. Rows of hot keys
are range-partitioned into evenly sized slices. Each slice is windowed separately and merged with a carry-over
computed from one partial aggregate per slice, so the result equals that of a single window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardflow.operators.skew import Skew
from wardflow.sources.scratch import checkpoint_to_storage

_SLICE = "_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` with mergeable partial results. ``merge`` takes the nearer range's result first."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate, which is null if there are no values."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def greatest(value: Column) -> MergeableAggregate:
    """Build a maximum aggregate, which is null if there are no values."""
    return MergeableAggregate(value, F.max, F.greatest)


def least(value: Column) -> MergeableAggregate:
    """Build a minimum aggregate, which is null if there are no values."""
    return MergeableAggregate(value, F.min, F.least)


def nearest_non_null(value: Column) -> MergeableAggregate:
    """Build an aggregate that returns the non-null value nearest to the current row."""
    return MergeableAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        depends_on_order=True,
    )


def _one_sided_window(
    keys: Sequence[str], order: Sequence[str], ahead: bool
) -> WindowSpec:
    """Build a window over all preceding or following rows. ``ahead`` reverses the sort to keep evaluation linear."""
    sort_columns = [F.desc(name) if ahead else F.asc(name) for name in order]
    return (
        Window.partitionBy(*keys)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. The order of ties is nondeterministic."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        skew: Skew | None = None,
        copies_matter: bool = True,
    ) -> "OrderedGroups":
        """Build ordered groups. List the most selective key first, since Spark sorts fastest by the first column.

        If ``df`` is expensive to compute, pass the ``skew`` of a cheaper table that includes its rows,
        measured on some or all of the keys. ``df`` is then evaluated only once.

        Range partitioning cannot separate identical rows. If duplicates can occur and do not affect the
        result, pass ``copies_matter=False`` to deduplicate the rows of hot keys.
        """
        if skew is None:
            skew = Skew.measure(df, keys)
        elif skew.hot_buckets:
            df = checkpoint_to_storage(df)
        if not skew.hot_buckets:
            return cls(tuple(keys), tuple(order), df, None)
        hot_df = df.where(skew.is_hot)
        partitioned = (
            hot_df if copies_matter else hot_df.distinct()
        ).repartitionByRange(skew.pieces, *keys, *order)
        # Range boundaries vary between evaluations, so checkpoint to keep the slice IDs stable.
        sliced = checkpoint_to_storage(
            partitioned.withColumn(_SLICE, F.spark_partition_id())
        )
        return cls(tuple(keys), tuple(order), df.where(~skew.is_hot), sliced)

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column | str) -> "OrderedGroups":
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def before(self, **aggregates: MergeableAggregate) -> "OrderedGroups":
        """Add a column for each aggregate over the preceding rows in the group."""
        return self._with_folds(aggregates, ahead=False)

    def after(self, **aggregates: MergeableAggregate) -> "OrderedGroups":
        """Add a column for each aggregate over the following rows in the group."""
        return self._with_folds(aggregates, ahead=True)

    def _with_folds(
        self, aggregates: dict[str, MergeableAggregate], ahead: bool
    ) -> "OrderedGroups":
        window = _one_sided_window(self.keys, self.order, ahead)
        columns = {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        sliced = None if self.sliced is None else self._fold_slices(aggregates, ahead)
        return replace(self, ordinary=self.ordinary.withColumns(columns), sliced=sliced)

    def _fold_slices(
        self, aggregates: dict[str, MergeableAggregate], ahead: bool
    ) -> DataFrame:
        window = _one_sided_window((*self.keys, _SLICE), self.order, ahead)
        columns = {
            name: agg.merge(
                agg.aggregate(agg.value).over(window), F.col("_carried")[name]
            )
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: at most one group crosses each slice boundary, so there are fewer rows than slices.
        carry_overs = F.broadcast(self._carries(aggregates, ahead))
        joined = self.sliced.join(
            carry_overs, F.struct(*self.keys, _SLICE) == F.col("_receiver"), "left"
        )
        return joined.withColumns(columns).drop("_receiver", "_carried")

    def _carries(
        self, aggregates: dict[str, MergeableAggregate], ahead: bool
    ) -> DataFrame:
        """Compute each slice's carry-over from its group's preceding slices, or following slices if ``ahead``."""

        def aggregate_slice(agg: MergeableAggregate) -> Column:
            if not agg.depends_on_order:
                return agg.aggregate(agg.value)
            sort_key = F.when(agg.value.isNotNull(), F.struct(*self.order))
            return (F.min_by if ahead else F.max_by)(agg.value, sort_key)

        partial_aggregates = self.sliced.groupBy(*self.keys, _SLICE).agg(
            *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
        )
        window = _one_sided_window(self.keys, [_SLICE], ahead)
        carry_columns = (
            agg.aggregate(F.col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        return (
            partial_aggregates.select(
                F.struct(*self.keys, _SLICE).alias("_receiver"),
                F.struct(*carry_columns).alias("_carried"),
                F.count("*").over(window).alias("_slices_passed"),
            )
            .where("_slices_passed > 0")
            .drop("_slices_passed")
        )
