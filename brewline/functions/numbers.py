"""Strict numeric parsing. Plain Spark casts also accept padding, NaN and hex."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(number: Column) -> Column:
    """Check that a number is finite; null for null. NaN fails, as Spark sorts it above infinity."""
    return F.abs(number.cast("double")) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def all_finite(names: Iterable[str]) -> Column:
    """Check that every column in ``names`` holds a finite number."""
    return reduce(and_, (is_finite(col(name)) for name in names))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer with the same rules as ``parse_integer``."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, allowing an exponent and surrounding spaces; null if invalid."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity."""
    return floor(number / divisor)
