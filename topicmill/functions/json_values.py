"""Strict parsing of JSON lines.

Spark's JSON reader is permissive: it coerces numbers to strings, ignores content after the first
value and accepts single quotes. This module parses fields as variants, which preserve their JSON
type, and the ``as_*`` functions return null on a type mismatch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"

_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_COLUMN = "fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def strip(col_name: str) -> Column:
    """Trim leading and trailing ASCII whitespace from a line."""
    line = F.col(col_name)
    # Trimming decodes the whole line, so skip it in the common case where there is nothing to trim.
    is_trimmed = line.startswith("{") & line.endswith("}")
    return F.when(is_trimmed, line).otherwise(F.btrim(line, F.lit(ASCII_WHITE_SPACE)))


def with_parsed_record(
    df: DataFrame, text: Column, fields: Iterable[str] | None = None
) -> DataFrame:
    """Parse ``text`` into a ``record`` column, null unless the text is a single UTF-8 JSON object.

    ``record`` is a struct with a variant for each of ``fields``, or, if ``fields`` is None, a map
    from every top-level key to a variant. Duplicate keys resolve to the last value. For variants,
    Spark only supports this through a session config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    element_type: DataType = VariantType()
    if fields is not None:
        element_type = StructType(
            [StructField(name, VariantType()) for name in (*fields, _SENTINEL_FIELD)]
        )

    # Wrap the text in a two-element array whose second element is a sentinel with the text's hash.
    # A matching hash in that position proves that the parser consumed the text as a single value.
    line = text.cast("string")
    line_hash = F.xxhash64(line)
    wrapped_json = F.concat(
        F.lit('{"pair":['),
        F.try_validate_utf8(line),
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        line_hash,
        F.lit("}]}"),
    )
    schema = (
        StructType()
        .add("pair", ArrayType(element_type))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )

    def extract_record(parsed: Column) -> Column:
        pair = parsed["pair"]
        if fields is None:
            pair = pair.try_cast("array<map<string,variant>>")
        sentinel_matches = (F.size(pair) == 2) & (
            F.get(pair, 1)[_SENTINEL_FIELD].try_cast("bigint") == line_hash
        )
        # The parser can skip a malformed field, but it still populates the corrupt record column.
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull() & sentinel_matches, F.get(pair, 0)
        )

    # The generator blocks predicate pushdown, so each line is parsed once however it is used.
    parsed_array = F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))
    return df.withColumn("record", F.explode(F.transform(parsed_array, extract_record)))


def json_type(value: Column) -> Column:
    """Return the JSON type: string, number, boolean, null, object or array. Null for a missing key."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(value.isNotNull(), "number")
    )


def get_field(value: Column, key: str) -> Column:
    """Extract the field ``key`` from a JSON object as a variant."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def as_string(value: Column) -> Column:
    """Return the decoded value of a JSON string."""
    return _cast_if_type(value, "STRING")


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean."""
    return _cast_if_type(value, "BOOLEAN")


def as_integer(value: Column) -> Column:
    """Return the value of a JSON integer if it fits in 64 bits."""
    return _cast_if_type(value, "BIGINT")


def as_quoted_integer(value: Column, max_digits: int | None = None) -> Column:
    """Parse a JSON string of ASCII digits as an integer if it fits in 64 bits."""
    digits = as_string(value)
    return F.when(
        digits.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z"), digits.try_cast("bigint")
    )


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))
