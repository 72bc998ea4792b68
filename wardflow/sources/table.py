"""Parquet destination tables with atomic commits.

Overwriting Parquet in place loses data if the job fails midway, and dynamic partition overwrite leaves
stale rows in a partition that should now be empty. Instead, each load writes new folders, partitioned by
calendar month of the period column, then commits a small versioned manifest listing the active folders.
Unaffected partitions are neither read nor rewritten, and no file is ever deleted.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.scope import FULL_SCOPE, Scope
from wardflow.sources import files
from wardflow.sources.pruning import build_pruning_filter
from wardflow.sources.spec import PERIOD_ROW_COUNT, TableSpec

# A feed's high-water mark: the sequence number of a micro-batch, delivery or run.
Position = int | None

_MONTH_COLUMN = "period_month"
_NULL_MONTH = 0
_MAX_FOLDERS_PER_MONTH = 16


def _to_month_key(day: date) -> int:
    return day.year * 100 + day.month


def _read_current_version(spark: SparkSession, path: str) -> dict | None:
    versions = files.list_names(spark, f"{path}/versions")
    return (
        json.loads(files.read_text(spark, f"{path}/versions/{versions[-1]}/table.json"))
        if versions
        else None
    )


def read_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the current version of a table that a job has written under ``output``."""
    if (manifest := _read_current_version(spark, f"{output}/{name}")) is None:
        raise FileNotFoundError(f"There is no table {name} under {output}")
    return Table(
        spark,
        output,
        TableSpec(name, manifest["columns"], **manifest.get("merging", {})),
    ).read()


class Table:
    """The versioned table ``spec.name`` under the folder ``output``, created if it does not exist.

    An instance sees the snapshot it opened plus its own writes. If another writer has committed since,
    a load raises FileExistsError and leaves the table unchanged.

    A load may specify a ``position``, which is committed atomically with its rows. A load whose position has
    already been reached is skipped, so replaying a batch after a crash is idempotent.

    A job's spec may omit columns that were added to the table later. Declaring an unknown column raises
    ValueError before anything is written.
    """

    def __init__(self, spark: SparkSession, output: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{output}/{spec.name}"
        self._state = _read_current_version(spark, self.path)
        if self._state is None:
            merge_config = {"key": spec.key, "fold": spec.fold, "live": spec.live}
            self._save(
                {
                    "version": 0,
                    "columns": spec.columns,
                    "merging": merge_config,
                    "folders": {},
                    "position": None,
                }
            )
        elif (stored_ddl := self._state["columns"]) != spec.columns:
            self.spec = replace(spec, columns=stored_ddl)
            if self.stored_schema.fields[: len(spec.schema)] != spec.schema.fields:
                raise ValueError(f"{self.path} exists with other columns: {stored_ddl}")

    @property
    def stored_schema(self) -> StructType:
        """The schema recorded in the manifest, including columns added after creation."""
        return StructType.fromDDL(self._state["columns"])

    @property
    def is_empty(self) -> bool:
        return not self._state["folders"]

    @property
    def position(self) -> Position:
        return self._state["position"]

    def has_applied(self, position: Position) -> bool:
        return (
            position is not None
            and self.position is not None
            and position <= self.position
        )

    def read(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        if self.spec.fold:
            return scope.select(
                self._merged(self._read(self._months_in(FULL_SCOPE))), self.spec.period
            )
        return scope.select(self._read(self._months_in(scope)), self.spec.period)

    def last_day(self) -> date | None:
        """Return the latest date in the period column, scanning only the latest month partition."""
        months = self._months_in(FULL_SCOPE)
        return (
            self._read({max(months)}).agg(F.max(F.to_date(self.spec.period))).first()[0]
            if months
            else None
        )

    def last_append(self) -> DataFrame:
        """Return the rows from the most recent append as stored, without merging."""
        return self._read_folders(self._state.get("appended", []))

    def holding(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``. Keys in ``df`` must be unique."""
        if self.is_empty:
            return self.read()
        return self._merged(self.spec.join_on_key(self._near(df), df, "left_semi"))

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table. Keys in ``df`` must be unique."""
        # Semi join first: unlike a direct anti join, it can broadcast a small batch and avoid shuffling the table.
        return (
            df
            if self.is_empty
            else self.spec.join_on_key(df, self.holding(df), "left_anti")
        )

    def append(self, df: DataFrame, position: Position = None) -> None:
        """Append rows, then compact the small folders of any month that exceeds the folder limit."""
        if not self.has_applied(position):
            self._publish(self.spec.conform(df), [], position)
            if small_folders := self._small_folders():
                # The append is already committed, so a write conflict during compaction is safe to ignore.
                with suppress(FileExistsError):
                    self._publish(
                        self.spec.folded(self._read_folders(small_folders)),
                        small_folders,
                    )

    def replace(
        self, df: DataFrame, scope: Scope = FULL_SCOPE, position: Position = None
    ) -> None:
        """Overwrite the rows within ``scope`` with ``df``, preserving all rows outside it."""
        if self.has_applied(position):
            return
        months = self._months_in(scope)
        output_df = self.spec.conform(df, scope)
        if months and scope != FULL_SCOPE:
            in_scope = scope.covers(self.spec.schema, self.spec.period)
            output_df = output_df.unionByName(
                self._read(months).where(~in_scope.eqNullSafe(True))
            )
            if self.spec.restates_totals(scope):
                output_df = output_df.withColumn(
                    PERIOD_ROW_COUNT,
                    F.count("*").over(Window.partitionBy(self.spec.period)),
                )
        self._publish(output_df, self._folders(months), position)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        position: Position = None,
    ) -> None:
        """Rewrite the month partitions containing changed keys with ``merge_fn(existing_df, changes_df)``.

        Keys in ``changes_df`` must be unique. ``merge_fn`` must preserve existing rows that have no matching change.
        """
        if self.has_applied(position):
            return
        months = self._months_in(FULL_SCOPE)
        if len(months) > 1:
            months = self._months_of(
                changes_df
                if self.spec.period in self.spec.key
                else self.holding(changes_df)
            )
        self._publish(
            self.spec.conform(merge_fn(self._read(months), changes_df)),
            self._folders(months),
            position,
        )

    def upsert(
        self, df: DataFrame, position: Position = None, deleted: str = "false"
    ) -> None:
        """Insert or replace rows by key. Rows matching ``deleted`` are tombstones that only delete their key."""
        upserts_df = df.where(f"({deleted}) IS NOT TRUE")

        def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return self.spec.join_on_key(
                existing_df, changes_df, "left_anti"
            ).unionByName(self.spec.conform(upserts_df))

        if self.is_empty:
            self.append(upserts_df, position)
        else:
            self.merge(df, apply_changes, position)

    def compact(self, scope: Scope = FULL_SCOPE) -> None:
        """Compact the month partitions in ``scope`` into evenly sized files after many small appends."""
        months = self._months_in(scope)
        self._publish(self.spec.folded(self._read(months)), self._folders(months))

    def add_columns(self, columns_ddl: str) -> None:
        """Add missing nullable columns from ``columns_ddl`` without rewriting data. They are null in existing rows."""
        schema = self.stored_schema
        new_fields = StructType(
            [
                field
                for field in StructType.fromDDL(columns_ddl)
                if field not in schema.fields
            ]
        )
        if any(
            not field.nullable or field.name.lower() in map(str.lower, schema.names)
            for field in new_fields
        ):
            raise ValueError(
                f"Only new, optional columns can be added to {self.path}, not: {new_fields.toDDL()}"
            )
        if new_fields:
            evolved_spec = replace(
                self.spec, columns=f"{self.spec.columns}, {new_fields.toDDL()}"
            )
            self._save(
                {
                    **self._state,
                    "version": self._state["version"] + 1,
                    "columns": evolved_spec.columns,
                }
            )
            self.spec = evolved_spec

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current version, which a retention policy can delete between loads."""
        data_path = f"{self.path}/data"
        all_folders = (
            f"{load_id}/{partition}"
            for load_id in files.list_names(self.spark, data_path)
            for partition in files.list_names(self.spark, f"{data_path}/{load_id}")
        )
        return [
            f"{data_path}/{folder}"
            for folder in all_folders
            if folder not in self._state["folders"]
        ]

    def _month(self) -> Column:
        date_expr = f"to_date(`{self.spec.period}`)" if self.spec.period else "NULL"
        return F.expr(
            f"coalesce(year({date_expr}) * 100 + month({date_expr}), {_NULL_MONTH})"
        )

    def _months_of(self, df: DataFrame) -> set[int]:
        return {month for (month,) in df.select(self._month()).distinct().collect()}

    def _months_in(self, scope: Scope) -> set[int]:
        months = set(self._state["folders"].values())
        if scope.start:
            months = {month for month in months if month >= _to_month_key(scope.start)}
        if scope.end:
            ends_on_month_boundary = scope.end == date(
                scope.end.year, scope.end.month, 1
            )
            months = {
                month
                for month in months
                if month <= _to_month_key(scope.end) - ends_on_month_boundary
            }
        return months

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.spec.folded(df).where(self.spec.live)

    def _near(self, df: DataFrame) -> DataFrame:
        """Read the rows that could match the keys in ``df``, pruning by month partition, date and key range."""
        period_field = (
            self.spec.schema[self.spec.period]
            if self.spec.period in self.spec.key
            else None
        )
        days, predicate = build_pruning_filter(
            df, self.spec.schema[self.spec.key[0]], period_field
        )
        months = (
            {_to_month_key(day) if day else _NULL_MONTH for day in days}
            if period_field
            else self._months_in(FULL_SCOPE)
        )
        return self._read(months).where(predicate)

    def _small_folders(self) -> list[str]:
        """Select folders to compact in months over the limit, skipping large ones that exceed the rest combined.

        This size-tiered approach rewrites each row only a logarithmic number of times as the table grows.
        """
        folders_by_month = defaultdict(list)
        small_folders = []
        for name, month in self._state["folders"].items():
            folders_by_month[month].append(name)
        for names in (
            names
            for names in folders_by_month.values()
            if len(names) > _MAX_FOLDERS_PER_MONTH
        ):
            sizes = sorted(
                (files.size(self.spark, f"{self.path}/data/{name}"), name)
                for name in names
            )
            while len(sizes) > 2 and sizes[-1][0] > sum(size for size, _ in sizes[:-1]):
                sizes.pop()
            small_folders += [name for _, name in sizes]
        return small_folders

    def _folders(self, months: set[int]) -> list[str]:
        return [
            name for name, month in self._state["folders"].items() if month in months
        ]

    def _read(self, months: set[int]) -> DataFrame:
        return self._read_folders(self._folders(months))

    def _read_folders(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spec.conform(self.spark.range(0)).limit(0)
        return self.spark.read.schema(self.spec.columns).parquet(
            *(f"{self.path}/data/{name}" for name in names)
        )

    def _publish(
        self,
        df: DataFrame,
        replaced_folders: Collection[str],
        position: Position = None,
    ) -> None:
        """Write ``df`` and commit a new version in which it supersedes ``replaced_folders``.

        Rebalancing stops every task from writing to every month partition, and sorting enables Parquet page skipping.
        """
        load_path = files.unique_path(f"{self.path}/data", "load")
        with_month_df = df.withColumn(_MONTH_COLUMN, self._month())
        balanced_df = (
            with_month_df.hint("rebalance", _MONTH_COLUMN)
            if self.spec.period
            else with_month_df
        )
        balanced_df.sortWithinPartitions(
            _MONTH_COLUMN, *self.spec.key[:1]
        ).write.partitionBy(_MONTH_COLUMN).parquet(load_path)
        load_id = load_path.rpartition("/")[2]
        added = {
            f"{load_id}/{name}": int(name.partition("=")[2])
            for name in files.list_names(self.spark, load_path)
        }
        folders = {
            name: month
            for name, month in self._state["folders"].items()
            if name not in replaced_folders
        } | added
        manifest_updates = {
            "folders": folders,
            "position": self.position if position is None else position,
        }
        if not replaced_folders:
            manifest_updates["appended"] = list(added)
        self._save(
            {**self._state, "version": self._state["version"] + 1, **manifest_updates}
        )

    def _save(self, manifest: dict) -> None:
        temp_path = files.unique_path(f"{self.path}/versions", ".draft")
        files.write_text(
            self.spark, f"{temp_path}/table.json", json.dumps(manifest, indent=1)
        )
        files.move(
            self.spark, temp_path, f"{self.path}/versions/{manifest['version']:010d}"
        )
        self._state = manifest
