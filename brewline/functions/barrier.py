"""Optimizer barrier that prevents predicate pushdown."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*columns: str) -> Column:
    """Project ``columns`` through a generator to block pushdown of downstream filters on them.

    When Spark pushes a filter below a plain projection, it inlines every referenced expression,
    repeating an expensive parse for each. Filters on a generator's output are not pushed below it.
    """
    return inline(array(struct(*columns)))
