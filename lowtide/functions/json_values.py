"""Strict parsing of untrusted JSON."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.arrays import let
from lowtide.functions.numeric import finite

# JSON number grammar (RFC 8259).
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# The sentinel is random so that a payload cannot spoof it to pass the completeness check.
_END_SENTINEL = f"end{uuid.uuid4().hex}"

# Spark parses the number -0 as the integer 0, which would be accepted as a valid account id.
_NEGATIVE_ZERO_PATTERN = r"-0(?<![eE]-0)(?=[\s,\]}])"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow :func:`parse_json_strict` to parse objects with duplicate keys, as JSON permits."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def _wrap_in_json_array(text: Column, sentinel_json: str) -> Column:
    normalized = F.regexp_replace(text, _NEGATIVE_ZERO_PATTERN, "-0.0")
    return F.concat(F.lit("["), normalized, F.lit(f",{sentinel_json}]"))


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value; return null for anything else.

    Spark's parser stops after the first value. Wrapping the text in an array that ends with a
    sentinel makes parsing fail on any trailing content.
    """
    wrapped = F.try_parse_json(_wrap_in_json_array(text, f'"{_END_SENTINEL}"'))

    def unwrap(items: Column) -> Column:
        is_complete = F.try_variant_get(items, "$[1]", "string") == _END_SENTINEL
        return F.when(is_complete, get_json_field(items, "$[0]"))

    return let(wrapped, unwrap)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse an object with a known schema, like :func:`parse_json_strict` but twice as fast.

    Fields that do not match their declared type are null.
    """
    wrapped = _wrap_in_json_array(text, f'{{"{_END_SENTINEL}":true}}')
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(
        wrapped, f"array<struct<{schema}, `{_END_SENTINEL}` boolean>>", strict_options
    )
    return let(
        parsed, lambda items: F.when(F.get(items, 1)[_END_SENTINEL], F.get(items, 0))
    )


def get_json_field(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "variant")


def get_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def finite_number(value: Column) -> Column:
    """Parse a finite JSON number, quoted or not, as a double; return null for any other value."""
    text = value.try_cast("string")
    return F.when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_account_id(value: Column) -> Column:
    """Parse ASCII digits, quoted or not, as a bigint; return null on invalid input or overflow."""
    is_integer_or_string = F.schema_of_variant(value).isin("BIGINT", "STRING")
    return F.when(is_integer_or_string, parse_digits(value.try_cast("string")))


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint; return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))
