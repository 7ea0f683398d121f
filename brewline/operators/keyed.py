"""Per-key aggregations and lookups that tolerate key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str | bool, DataFrame], tag_col: str) -> DataFrame:
    """Union ``dfs``, recording each row's source label in ``tag_col``."""
    return union_all(df.withColumn(tag_col, lit(label)) for label, df in dfs.items())


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return each key's last row by ``order``, plus any ``extra_aggs`` over all its rows.

    Implemented as an aggregation, so it benefits from partial aggregation before the shuffle and
    also works on a stream in update mode.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    aggregated = df.groupBy(*keys).agg(latest, *extra_aggs)
    extra_cols = aggregated.columns[len(keys) + 1 :]
    return aggregated.select("*", "_latest.*").select(*df.columns, *extra_cols)


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``keys`` using null-safe equality.

    ``lookup`` has one or a few rows per key and is usually an aggregate. Joining on the plain
    keys would reuse that aggregate's partitions, which adaptive query execution can't split.
    Joining on a single struct gives each side its own exchange, so Spark broadcasts the lookup if
    it turns out to be small, and otherwise splits a hot key of ``df`` across many tasks.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    keyed_lookup = lookup.select(struct(*keys).alias("_entry_key"), *value_cols)
    return df.join(keyed_lookup, struct(*keys) == col("_entry_key"), "left").drop(
        "_entry_key"
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each key's first ``limit`` rows by ``order``, with a 1-based row number in ``place``.

    Spark applies the row number filter within each task before the shuffle, so a large group is
    never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
