"""Interval join of drinks to nutrition records by key and event time."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    unix_millis,
)

from brewline.conventions import JOIN_BOUND
from brewline.functions.numbers import floor_div
from brewline.functions.times import duration_millis
from brewline.operators.keyed import union_tagged
from brewline.session import shuffle_partitions

SALT_BUCKET_SCHEMA = "rec_key string, lanes int"

# Work is measured in joined pairs.
_WORK_PER_SALT_BUCKET = 200_000
_WORK_PER_RECORD = 10
_SAMPLES_PER_SKEWED_SIDE = 10
_RECORDS_PER_SALT_BUCKET = 100_000


def prepare_join_side(
    records: DataFrame, side: str, *columns: Column | str
) -> DataFrame:
    """Select ``rec_key``, ``<side>_offset``, ``<side>_time`` and ``columns`` for one join side."""
    return records.select(
        "rec_key",
        col("rec_offset").alias(f"{side}_offset"),
        col("rec_time").alias(f"{side}_time"),
        *columns,
    )


def filter_joinable(records: DataFrame) -> DataFrame:
    """Drop tombstones and records with a null key."""
    return records.filter(isnotnull("rec_key") & isnotnull("payload"))


def time_bucket(time_ms: Column, bound: timedelta) -> Column:
    """Return the time bucket index. Buckets are one join window wide, so a window spans at most two."""
    return floor_div(time_ms, 2 * duration_millis(bound) + 1)


def interval_join(
    drinks: DataFrame,
    nutrition: DataFrame,
    bound: timedelta = JOIN_BOUND,
    how: str = "inner",
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Join same-key records at most ``bound`` apart, adding the later time as ``pair_time``.

    Both inputs come from ``prepare_join_side`` and must be both batch or both streaming. Joining
    on key and time bucket spreads a hot key over time and compares each drink only with nearby
    records. ``lanes`` gives the salt bucket count for keys where even one time bucket is too large
    for a task: their drinks are hashed across the salt buckets and their nutrition records are
    replicated to each. A stream must use the same ``lanes`` for the lifetime of its checkpoint.
    """
    bound_ms = duration_millis(bound)
    nutrition_ms = unix_millis("nutrition_time")
    left = with_salt_buckets(drinks, lanes).withColumns(
        {
            "_cell": time_bucket(unix_millis("drink_time"), bound),
            "_lane": pmod(F.hash("drink_offset"), col("lanes")),
        }
    )
    time_buckets = sequence(
        time_bucket(nutrition_ms - bound_ms, bound),
        time_bucket(nutrition_ms + bound_ms, bound),
    )
    right = (
        with_salt_buckets(nutrition, lanes)
        .withColumn("_right_cell", explode(time_buckets))
        .withColumn("_right_lane", explode(sequence(lit(0), col("lanes") - 1)))
        .withColumnRenamed("rec_key", "_right_key")
    )
    drink_time = col("drink_time")
    join_conditions = [
        col("rec_key") == col("_right_key"),
        col("_cell") == col("_right_cell"),
        col("_lane") == col("_right_lane"),
        col("nutrition_time") >= drink_time - lit(bound),
        col("nutrition_time") <= drink_time + lit(bound),
    ]
    return (
        left.join(right, join_conditions, how)
        .drop("lanes", "_cell", "_lane", "_right_key", "_right_cell", "_right_lane")
        .withColumn("pair_time", greatest("drink_time", "nutrition_time"))
    )


def plan_lanes(
    drinks: DataFrame,
    nutrition: DataFrame,
    bound: timedelta = JOIN_BOUND,
    lane_work: int = _WORK_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each skewed key and its salt bucket count (``lanes``), estimated from a sample.

    A time bucket's cost depends on its drinks and their pairs. Each key gets enough salt buckets
    for its most expensive time bucket, capped where replicating its nutrition records outweighs
    the gain. Salting affects only load balance. Materialize the result before using it, so that
    Spark knows its size and broadcasts it only if it is small.
    """
    fraction = min(1.0, _SAMPLES_PER_SKEWED_SIDE / math.sqrt(lane_work))
    num_partitions = shuffle_partitions(drinks.sparkSession)
    sides = {"drinks": drinks, "nutrition": nutrition}

    def estimate_count(side: str) -> Column:
        # A single sampled record is most likely the only one, and isn't scaled up.
        sample_count = count_if(col("side") == side)
        return greatest(sample_count, (sample_count - 1) / fraction).alias(side)

    peak_cost = F.max(col("drinks") * (col("nutrition") + _WORK_PER_RECORD))
    replication_cost = _WORK_PER_RECORD * (F.sum("nutrition") + 1) / num_partitions
    num_salt_buckets = least(
        peak_cost / lane_work, sqrt(peak_cost / replication_cost), lit(num_partitions)
    )
    return (
        union_tagged(sides, "side")
        .filter(isnotnull("rec_key"))
        .sample(fraction, seed=0)
        .groupBy("rec_key", time_bucket(unix_millis("rec_time"), bound))
        .agg(*map(estimate_count, sides))
        .groupBy("rec_key")
        .agg(ceil(num_salt_buckets).cast("int").alias("lanes"))
        .filter(col("lanes") > 1)
    )


def plan_time_bucket_salting(
    drinks: DataFrame,
    nutrition: DataFrame,
    bound: timedelta,
    lane_records: int = _RECORDS_PER_SALT_BUCKET,
) -> DataFrame:
    """Like ``plan_lanes``, but based only on records per time bucket, for jobs that build no pairs."""
    fraction = min(1.0, _SAMPLES_PER_SKEWED_SIDE**2 / lane_records)
    sampled = (
        drinks.unionByName(nutrition).dropna(subset="rec_key").sample(fraction, seed=0)
    )
    bucket_counts = sampled.groupBy(
        "rec_key", time_bucket(unix_millis("rec_time"), bound)
    ).count()
    num_salt_buckets = (
        ceil(F.max("count") / (fraction * lane_records)).cast("int").alias("lanes")
    )
    return (
        bucket_counts.groupBy("rec_key").agg(num_salt_buckets).filter(col("lanes") > 1)
    )


def with_salt_buckets(records: DataFrame, lanes: DataFrame | None) -> DataFrame:
    """Add each key's salt bucket count as ``lanes``, defaulting to 1 for unlisted keys."""
    if lanes is None:
        return records.withColumn("lanes", lit(1))
    return records.join(lanes, "rec_key", "left").withColumn(
        "lanes", coalesce("lanes", lit(1))
    )
