"""Exact arithmetic for counts, money and numeric codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts or subtotals, or null if all are null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def divide_and_round(total: Column, divisor: Column, half_even: bool = False) -> Column:
    """Round the exact quotient to a whole number. Ties round away from zero unless ``half_even`` is set."""
    quotient = total.cast(MONEY_TOTAL_TYPE) / divisor
    return (F.bround(quotient) if half_even else F.round(quotient)).cast(
        "decimal(28,0)"
    )


def parse_numeric_code(text: Column | str, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits, optionally padded with spaces. Return null for other input."""
    digits = F.regexp_extract(text, rf"\A *([0-9]{{1,{max_digits}}}) *\z", 1)
    return F.when(digits != "", digits.cast(f"decimal({max_digits},0)"))
