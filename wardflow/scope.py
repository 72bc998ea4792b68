"""Date range and facility filters for a job."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Facility codes, or None for all facilities.
Facilities = tuple[int | str, ...] | None


def next_month_start(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


@dataclass(frozen=True)
class Scope:
    """A half-open period ``[start, end)`` and a facility filter. A field set to None is unrestricted."""

    start: date | None = None
    end: date | None = None
    facilities: Facilities = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def day(cls, day: date, facilities: Facilities = None) -> "Scope":
        return cls(day, day + timedelta(days=1), facilities)

    @classmethod
    def month(cls, day: date, facilities: Facilities = None) -> "Scope":
        return cls(day.replace(day=1), next_month_start(day), facilities)

    def bounds(self) -> tuple[date, date]:
        """Return ``(start, end)`` for reports that list every day. Raise ValueError if either is missing."""
        if not (self.start and self.end):
            raise ValueError("This report needs a period with a start and an end")
        return self.start, self.end

    def whole_months(self) -> "Scope":
        """Return a copy with the period expanded to full calendar months."""
        start = self.start and self.start.replace(day=1)
        end = self.end and next_month_start(self.end - timedelta(days=1))
        return replace(self, start=start, end=end)

    def facility_codes(self, schema: StructType) -> list[int] | list[str]:
        """Cast the facility codes to the schema's ``facility_id`` type, which is string in some tables.

        Raises ValueError if the column is numeric and a code is not an integer.
        """
        codes = [str(code) for code in self.facilities]
        if isinstance(schema["facility_id"].dataType, StringType):
            return codes
        if invalid_codes := [
            code for code in codes if not code.strip().removeprefix("-").isdecimal()
        ]:
            raise ValueError(f"These facility codes are no numbers: {invalid_codes}")
        return [int(code) for code in codes]

    def limits(self) -> list[tuple[str, date]]:
        """Return a (SQL comparison operator, bound) pair for each period bound that is set."""
        return [
            (op, bound) for op, bound in ((">=", self.start), ("<", self.end)) if bound
        ]

    def covers(self, schema: StructType, *time_cols: str) -> Column:
        """Build a pushdown-compatible predicate that ``facility_id`` and any of ``time_cols`` are in scope."""

        def build_range_predicate(time_col: str) -> str:
            data_type = schema[time_col].dataType.simpleString()
            return " AND ".join(
                f"`{time_col}` {op} CAST('{bound}' AS {data_type})"
                for op, bound in self.limits()
            )

        condition = F.expr(
            " OR ".join(map(build_range_predicate, time_cols))
            if self.limits()
            else "true"
        )
        if self.facilities is not None:
            condition &= F.col("facility_id").isin(self.facility_codes(schema))
        return condition

    def select(self, df: DataFrame, *time_cols: str) -> DataFrame:
        """Filter ``df`` to the rows in scope, as defined by ``covers``."""
        return (
            df if self == FULL_SCOPE else df.where(self.covers(df.schema, *time_cols))
        )


FULL_SCOPE = Scope()
