"""Peak topic load over short sliding windows, used to size batches and join state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    lit,
    max_by,
    octet_length,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from brewline.conventions import JOIN_BOUND, PUBLISH_INTERVAL
from brewline.functions.times import utc_date
from brewline.operators.lateness import window_width
from brewline.operators.ordered import before, with_running_aggregates
from brewline.session import materialize
from brewline.sources.dataset import ALL_RECORDS, read_tables

_MEASURES = ("records", "bytes")


def compute_daily_peaks(records: DataFrame, window_seconds: Sequence[int]) -> DataFrame:
    """Compute peak record and byte counts per topic, UTC day and sliding window size.

    Only windows that end at a record are considered. Each record emits an entry event at its
    timestamp and an exit event just after each window size has elapsed. Running sums over these
    events (a sweep line) give all window totals in linear work.
    """
    event_micros = unix_micros("rec_time")
    measures = {"records": lit(1), "bytes": zeroifnull(octet_length("payload"))}
    delta_cols = {
        f"{name}_{size}": (name, size) for size in window_seconds for name in _MEASURES
    }

    def build_event(timestamp: Column, sign: int, sizes: Sequence[int]) -> Column:
        deltas = (
            (measures[name] * sign * int(size in sizes)).alias(column)
            for column, (name, size) in delta_cols.items()
        )
        return struct(
            timestamp.alias("at"), lit(sign > 0).alias("ends_window"), *deltas
        )

    exit_events = (
        build_event(event_micros + size * 1_000_000 + 1, -1, [size])
        for size in window_seconds
    )
    events = materialize(
        records.select(
            "topic",
            inline(array(build_event(event_micros, 1, window_seconds), *exit_events)),
        )
        .groupBy("topic", "at")
        .agg(
            bool_or("ends_window").alias("ends_window"),
            *(F.sum(c).alias(c) for c in delta_cols),
        )
    )
    prefix_sums = {
        f"earlier_{column}": before(F.sum, col(column)) for column in delta_cols
    }

    def get_window_total(name: str, size: int) -> Column:
        return (zeroifnull(f"earlier_{name}_{size}") + col(f"{name}_{size}")).alias(
            name
        )

    windows = (
        struct(
            lit(size).alias("window_seconds"),
            *(get_window_total(name, size) for name in _MEASURES),
        )
        for size in window_seconds
    )
    window_end = timestamp_micros("at")
    return (
        with_running_aggregates(events, ["topic"], ["at"], prefix_sums)
        .filter("ends_window")
        .select("topic", "at", inline(array(*windows)))
        .groupBy("topic", utc_date(window_end).alias("rec_date"), "window_seconds")
        .agg(
            F.max("records").alias("peak_records"),
            max_by(window_end, struct("records", -col("at"))).alias("peak_time"),
            F.max("bytes").alias("peak_bytes"),
        )
    )


def topic_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's daily peak records and bytes per commit interval and per join window."""
    window_seconds = [
        int(size.total_seconds())
        for size in (PUBLISH_INTERVAL, window_width(JOIN_BOUND))
    ]
    return compute_daily_peaks(
        read_tables(spark, data_dir, ALL_RECORDS), window_seconds
    )
