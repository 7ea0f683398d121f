"""Exact medians for groups of any size, computed from value counts instead of individual rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from brewline.operators.ordered import after, before, with_running_aggregates
from brewline.session import materialize


def compute_weighted_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return each group's median of ``value``, averaging the middle two, and its total ``count``.

    Rows of ``df`` are weighted by ``count`` and must have finite values. A high-cardinality group
    is sorted in range partitions, never in a single task.
    """
    count = col("count")
    histogram = materialize(
        df.groupBy(*keys, value.alias("_value")).agg(F.sum(count).alias("count"))
    )
    running_counts = {"_below": before(F.sum, count), "_above": after(F.sum, count)}
    count_below, count_above = map(zeroifnull, running_counts)
    return (
        with_running_aggregates(histogram, keys, ["_value"], running_counts)
        .filter(F.abs(count_below - count_above) <= count)
        .groupBy(*keys)
        .agg(
            (F.min("_value") / 2 + F.max("_value") / 2).alias(output_col),
            F.max(count_below + count + count_above).alias("count"),
        )
    )
