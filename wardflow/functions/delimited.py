"""Strict parsers for delimited lines and their field values.

Spark's CSV reader and casts are permissive: they accept stray quotes, trim whitespace and parse
``2024-1-5`` as a date. A loader that must report why a line is invalid needs the strict parsers below.
Each returns null for malformed input.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

# Possessive quantifiers keep matching linear in time and avoid a stack overflow on long lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Each field must be fully quoted or contain no quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"))
    has_valid_quoting = _full_match(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def get_csv_value(fields: Column, index: int) -> Column:
    """Return the unquoted, unescaped value at zero-based ``index`` of a ``split_csv_fields`` result."""
    field = F.get(fields, index)
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_text_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line in the bulk text format on every delimiter, with no quoting or escaping."""
    return F.split(line, re.escape(delimiter))


def get_text_value(fields: Column, index: int) -> Column:
    """Return the raw value at zero-based ``index`` of a ``split_text_fields`` result, or null for ``NULL_MARKER``."""
    return F.nullif(F.get(fields, index), F.lit(NULL_MARKER))


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format, optionally followed by a time of 00:00:00."""
    return F.when(_full_match(text, f"{_DATE}(?: 00:00:00)?"), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format."""
    return F.when(_full_match(text, f"{_DATE} {_TIME}"), text.try_cast("timestamp_ntz"))


def parse_strict_int(text: Column) -> Column:
    """Parse a 32-bit integer written as ASCII digits with an optional leading minus sign."""
    return F.when(_full_match(text, "-?[0-9]++"), text.try_cast("int"))


def parse_strict_amount(text: Column) -> Column:
    """Parse an amount with an optional minus sign, up to 16 integer digits and up to two decimal places."""
    return F.when(
        _full_match(text, r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"),
        text.try_cast("decimal(18,2)"),
    )
