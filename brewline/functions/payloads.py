"""Serialize JSON payloads and extract typed values from payloads parsed as variants.

Numbers are parsed from a value's JSON text. This is faster than casting the variant, and a cast
would also coerce booleans and padded strings to numbers.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    regexp_extract,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    unix_millis,
    when,
)

from brewline.functions.numbers import parse_decimal, parse_integer
from brewline.schemas import PAYLOAD_TYPES


def encode(fields: Iterable[Column | str]) -> Column:
    """Serialize ``fields`` as a compact JSON object, preserving field order and null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def read_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def read_integer(value: Column) -> Column:
    """Read a JSON number (truncated toward zero) or quoted integer as a 32-bit int, else null."""
    token = to_json(value)
    integer_part = when(
        token.contains("E"), token.cast("double").try_cast("int")
    ).otherwise(substring_index(token, ".", 1).try_cast("int"))
    return when(_is_number(token), integer_part).otherwise(
        parse_integer(_strip_quotes(token))
    )


def read_double(value: Column) -> Column:
    """Read a JSON number or quoted decimal as a finite double, else null."""
    token = to_json(value)
    return when(_is_number(token), token.cast("double")).otherwise(
        parse_decimal(_strip_quotes(token))
    )


_READERS = {"string": read_text, "int": read_integer, "double": read_double}


def read_field(value: Column, field_name: str) -> Column:
    """Read a value as the type declared for ``field_name``; null if it cannot be parsed."""
    return _READERS[PAYLOAD_TYPES[field_name]](value)


def _is_number(token: Column) -> Column:
    """Check for a JSON number. Double overflow serializes as the string "Infinity", so it fails."""
    return F.ascii(token).between(ord("-"), ord("9"))


def _strip_quotes(token: Column) -> Column:
    return btrim(token, lit('"'))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(type_name == "VOID", "null")
        .when(type_name.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(type_name))
        .otherwise("number")
    )


def join_id(product_name: Column, timestamp: Column) -> Column:
    """Build a joined record's ID in the form ``<product name>_<epoch milliseconds>``."""
    return concat(product_name, lit("_"), unix_millis(timestamp).cast("string"))


def join_id_millis(identifier: Column) -> Column:
    """Extract the epoch millis after a join ID's last "_" (names may contain "_"), else null."""
    return regexp_extract(identifier, r"_([0-9]++)\z", 1).try_cast("bigint")
