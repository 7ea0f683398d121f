"""Hourly record volume forecasts for topics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    try_divide,
    when,
    zeroifnull,
)

from brewline.functions.numbers import floor_div
from brewline.functions.times import HOUR_MS, epoch_hour
from brewline.operators.keyed import join_lookup, union_all
from brewline.sources.dataset import JOIN_INPUTS, read_tables

_WEEK_HOURS = 7 * 24


def forecast_last_week(records: DataFrame, source: str) -> DataFrame:
    """Return actual and forecast counts for the last 168 hours of each ``source``.

    The forecast is fitted on all earlier hours: a seasonal baseline (the mean count for that hour
    of the week) times a linear trend. Empty training hours are never generated: hours that share
    an hour of the week are evenly spaced, so their mean and variance have a closed form given
    their number. The fit therefore needs only 168 rows per source.
    """
    hour = col("hour")
    horizon = col("ahead")
    count = col("count")
    hourly_counts = records.groupBy(
        source, epoch_hour(col("rec_time")).alias("hour")
    ).count()
    train_ranges = hourly_counts.groupBy(source).agg(
        F.min(hour).alias("first"), (F.max(hour) - _WEEK_HOURS).alias("last_seen")
    )
    forecast_steps = explode(sequence(lit(1), lit(_WEEK_HOURS)))
    series = union_all(
        [
            join_lookup(hourly_counts, train_ranges, [source]).withColumn(
                "ahead", hour - col("last_seen")
            ),
            train_ranges.withColumn("ahead", forecast_steps).withColumn(
                "count", lit(0)
            ),
        ]
    )
    hour_of_week = (pmod(horizon - 1, lit(_WEEK_HOURS)) + 1).alias("target")
    train_count = when(horizon <= 0, count.cast("double")).otherwise(0)
    by_hour_of_week = series.groupBy(*train_ranges.columns, hour_of_week).agg(
        F.sum(when(horizon > 0, count)).alias("actual"),
        F.sum(train_count).alias("seen"),
        F.sum(train_count * horizon).alias("seen_moment"),
    )

    def sum_by_source(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(source))

    # The trend is a least-squares fit of actual / baseline, weighted by the baseline. By
    # construction, it equals 1 at the weighted mean of the training hours.
    target = col("target")
    train_total = col("seen")
    centre = col("middle")
    weeks = floor_div(col("last_seen") + target - col("first"), _WEEK_HOURS)
    mean_hour = target - _WEEK_HOURS * (weeks + 1) / 2
    mean_sq_dev = _WEEK_HOURS**2 * (weeks**2 - 1) / 12 + (mean_hour - centre) ** 2
    slope = try_divide(
        sum_by_source(col("seen_moment") - centre * train_total),
        sum_by_source(train_total * mean_sq_dev),
    )
    trend = 1 + zeroifnull(slope * (target - centre))
    weighted = by_hour_of_week.withColumn(
        "middle",
        try_divide(sum_by_source(train_total * mean_hour), sum_by_source(train_total)),
    )
    return weighted.select(
        source,
        timestamp_millis((col("last_seen") + target) * HOUR_MS).alias("hour_start"),
        "actual",
        greatest(try_divide(train_total, F.abs(weeks)) * trend, lit(0.0)).alias(
            "forecast"
        ),
    )


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week for both join inputs, to plan capacity and detect stalled producers."""
    return forecast_last_week(read_tables(spark, data_dir, JOIN_INPUTS), "source_table")
