"""Per-record stream time, watermarking and late-record detection for the join."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from brewline.conventions import JOIN_BOUND
from brewline.functions.barrier import pushdown_barrier
from brewline.functions.times import duration
from brewline.operators.keyed import join_lookup
from brewline.operators.ordered import before, with_running_aggregates

# Spark's watermark starts at the Unix epoch and drops older rows. This shifts even year 1 past it.
WATERMARK_SHIFT = timedelta(days=720_000)


def window_width(bound: timedelta) -> timedelta:
    """Return the full width of a join window, which is also the allowed lateness."""
    return 2 * bound


def with_stream_time(
    records: DataFrame, source: str, initial_times: DataFrame | None = None
) -> DataFrame:
    """Add ``stream_time``: the maximum event time at earlier offsets of the same ``source``.

    When resuming a log, ``initial_times`` holds each source's ``stream_time`` before these records.
    """
    running_aggs = {"stream_time": before(F.max, col("rec_time"))}
    aggregated = with_running_aggregates(
        records, [source], ["rec_offset"], running_aggs
    )
    if initial_times is None:
        return aggregated
    joined = join_lookup(
        aggregated,
        initial_times.select(source, col("stream_time").alias("_start")),
        [source],
    )
    return joined.withColumn("stream_time", greatest("stream_time", "_start")).drop(
        "_start"
    )


def with_watermark(stream: DataFrame, grace_period: timedelta) -> DataFrame:
    """Add a watermark that accepts records delayed by up to and including ``grace_period``.

    A pushdown barrier keeps downstream filters from running before the watermark. Every record
    therefore advances it, and windows close even when no records pass those filters.

    ``rec_time`` is shifted by ``WATERMARK_SHIFT``; apply ``restore_event_time`` to output times.
    """
    shifted = stream.withColumn(
        "rec_time", _shift_timestamp("rec_time", WATERMARK_SHIFT)
    )
    watermarked = shifted.withWatermark(
        "rec_time", duration(grace_period + timedelta(milliseconds=1))
    )
    return watermarked.select(
        "rec_time", pushdown_barrier(*stream.drop("rec_time").columns)
    )


def restore_event_time(timestamp: Column | str) -> Column:
    """Undo the timestamp shift applied by ``with_watermark``."""
    return _shift_timestamp(timestamp, -WATERMARK_SHIFT)


def is_late(bound: timedelta = JOIN_BOUND) -> Column:
    """Return whether a record lags its ``stream_time`` by more than the join window's width."""
    window_closed = col("rec_time") < col("stream_time") - lit(window_width(bound))
    return coalesce(window_closed, lit(False))


def _shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp in epoch microseconds, as day intervals depend on the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + delta // timedelta(microseconds=1))
