"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` accepts single quotes, ignores trailing content and does not distinguish
malformed JSON from a valid document with a type mismatch. This module wraps the text in an array,
followed by a sentinel. The sentinel is parsed as the second element only if the text is a single JSON value.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from wardflow.functions.barrier import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

# The keys are random so that input cannot close the array early and inject its own array or sentinel.
_ITEMS = f"items_{secrets.token_hex(8)}"
_SEAL = f"seal_{secrets.token_hex(8)}"


def with_parsed_json(df: DataFrame, text: Column, schema_ddl: str) -> DataFrame:
    """Add ``well_formed`` (whether ``text`` is a single JSON value) and ``document`` (its parsed content).

    ``schema_ddl`` describes the expected object, whose leaf fields are strings. Keys must match exactly, and
    duplicate keys resolve to the last value. Non-string leaves are returned as compact JSON. A field that is
    missing, or is not the expected object or array, is null. The whole document is null for malformed JSON.

    Documents that match the schema are parsed once. Only the others fall back to the slower untyped path.
    """
    envelope = F.concat(F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',{{"{_SEAL}":""}}]}}'))
    typed = f"_typed.{_ITEMS}"
    untyped = f"_untyped.{_ITEMS}"
    matches_schema = F.expr(
        f"_typed.fault IS NULL AND array_size({typed}) = 2 AND get({typed}, 1).{_SEAL} IS NOT NULL"
    )
    is_parseable = F.expr(
        f"_untyped.fault IS NULL AND array_size({untyped}) = 2 AND contains(get({untyped}, 1), '{_SEAL}')"
    )
    fallback = _parse_by_level(F.expr(f"{untyped}[0]"), StructType.fromDDL(schema_ddl))
    document = F.when(matches_schema, F.expr(f"{typed}[0]").dropFields(_SEAL)).when(
        is_parseable & text.rlike(r"\A\s*\{"), fallback
    )
    well_formed = (
        matches_schema | is_parseable | _is_single_json_value(text)
    ).eqNullSafe(True)
    parsed = (
        df.withColumn(
            "_typed", _parse_items(envelope, f"struct<{schema_ddl}, {_SEAL} string>")
        )
        .withColumn(
            "_untyped",
            F.when(~matches_schema.eqNullSafe(True), _parse_items(envelope, "string")),
        )
        .select(
            *df.columns, well_formed.alias("well_formed"), document.alias("document")
        )
    )
    return with_pushdown_barrier(parsed, "well_formed", "document")


def _parse_items(envelope: Column, item_type: str) -> Column:
    return F.from_json(
        envelope, f"{_ITEMS} array<{item_type}>, fault string", _STRICT_JSON_OPTIONS
    )


def _is_single_json_value(text: Column) -> Column:
    """Validate JSON that is nested too deeply for Spark to copy, by having the parser skip over it instead.

    Only a single JSON value is valid both as an object's field value and as the content of an array.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        envelope = F.concat(
            F.lit(f'{{"skipped":{prefix}'), text, F.lit(f'{suffix},"{_SEAL}":""}}')
        )
        return F.from_json(envelope, f"{_SEAL} string", _STRICT_JSON_OPTIONS)[
            _SEAL
        ].isNotNull()

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def _parse_by_level(compact_json: Column, schema: ArrayType | StructType) -> Column:
    """Parse a compact, well-formed object or array one nesting level at a time to avoid type mismatches."""
    if isinstance(schema, ArrayType):
        elements = F.from_json(compact_json, "array<string>", _STRICT_JSON_OPTIONS)
        return F.transform(
            elements,
            lambda element: _parse_part(compact_json, "", element, schema.elementType),
        )

    def parse_fields(raw: Column) -> Column:
        values = (
            _parse_part(
                compact_json, f'"{field.name}":', raw[field.name], field.dataType
            )
            for field in schema
        )
        return F.struct(
            *(value.alias(name) for value, name in zip(values, schema.names))
        )

    raw_fields = F.from_json(
        compact_json,
        ", ".join(f"`{name}` string" for name in schema.names),
        _STRICT_JSON_OPTIONS,
    )
    # Wrap the object in a single-element array so that it is parsed once rather than once per field.
    return F.transform(F.array(raw_fields), parse_fields)[0]


def _parse_part(
    parent_json: Column, key_prefix: str, value: Column, data_type: DataType
) -> Column:
    if not isinstance(data_type, (ArrayType, StructType)):
        return value
    # JSON embedded in a string is quoted and escaped in its parent, so the substring check excludes it.
    opening_bracket = "[" if isinstance(data_type, ArrayType) else "{"
    is_container = F.startswith(value, F.lit(opening_bracket)) & F.contains(
        parent_json, F.concat(F.lit(key_prefix), value)
    )
    return F.when(is_container, _parse_by_level(value, data_type))
