"""Table specifications and write-time validation."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardflow.scope import FULL_SCOPE, Scope

LOAD_TIME = "date_time"
# Optional column holding the total number of rows in the same period.
PERIOD_ROW_COUNT = "source_row_count"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema, from which its staging layout, DDL and validation checks are derived.

    ``columns`` is DDL, in which NOT NULL marks a required column. ``key`` lists the merge key columns.
    ``period`` names the date or time column by which the table is loaded and pruned.

    Setting ``fold`` makes the table merge-on-read: changes are appended, then merged at query time. It lists
    struct-valued SQL aggregates that reduce all rows with the same key to one, and they must be commutative
    and associative. Readers see only the merged rows that match the SQL predicate ``live``.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    period: str | None = None
    fold: tuple[str, ...] = ()
    live: str = "true"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Select the table's columns from ``df`` by name and cast them to the declared types.

        A missing ``date_time`` defaults to the load time in UTC; other missing columns default to null. Writing
        the result fails if a required column is null or a row falls outside ``scope``.
        """
        input_columns = set(df.columns)
        conformed_df = df.selectExpr(
            *(self._bind(field, input_columns) for field in self.schema)
        )
        if scope == FULL_SCOPE:
            return conformed_df
        message = f"A row for {self.name} lies outside the period or facilities being replaced"
        return conformed_df.where(
            F.assert_true(scope.covers(self.schema, self.period), message).isNull()
        )

    def folded(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key if the table defines ``fold``; otherwise return ``df`` unchanged."""
        if not self.fold:
            return df
        aggregates = {f"_part{index}": expr for index, expr in enumerate(self.fold)}
        merged_df = df.groupBy(*self.key).agg(
            *(F.expr(expr).alias(name) for name, expr in aggregates.items())
        )
        return merged_df.select(
            *self.key, *(f"{name}.*" for name in aggregates)
        ).select(self.schema.names)

    def restates_totals(self, scope: Scope) -> bool:
        """Return whether overwriting ``scope`` changes ``PERIOD_ROW_COUNT`` for other facilities' rows."""
        return scope.facilities is not None and PERIOD_ROW_COUNT in self.schema.names

    def join_on_key(
        self, left_df: DataFrame, right_df: DataFrame, how: str
    ) -> DataFrame:
        """Perform a null-safe semi or anti join on the table's key."""
        condition = F.expr(
            " AND ".join(f"`{name}` <=> `other_{name}`" for name in self.key)
        )
        return left_df.join(
            right_df.selectExpr(*(f"`{name}` AS `other_{name}`" for name in self.key)),
            condition,
            how,
        )

    def _bind(self, field: StructField, input_columns: set[str]) -> str:
        default = f"'{utc_now()}'" if field.name == LOAD_TIME else "NULL"
        expr = f"`{field.name}`" if field.name in input_columns else default
        expr = f"CAST({expr} AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('Null in the required column {self.name}.{field.name}'))"
        return f"{expr} AS `{field.name}`"
