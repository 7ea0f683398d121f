"""Analysis of the router's running totals: full history, anomalies and threshold sweeps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from brewline.conventions import CALORIE_THRESHOLD, TOTAL_TOPICS
from brewline.functions.drinks import milk_category
from brewline.operators.decode import filter_valid_records
from brewline.operators.ordered import before, with_running_aggregates
from brewline.operators.routing import (
    ROUTER_FIELDS,
    compute_running_totals,
    compute_total_contributions,
    total_record_columns,
)
from brewline.session import materialize
from brewline.sources.dataset import (
    PRODUCT_RECORDS,
    RESULT_RECORDS,
    read_for_parsing,
    read_table,
)

SWEPT_THRESHOLDS = range(0, 601, 10)

_TOTAL_PAYLOAD = r"\A-?[0-9]{1,18}\z"


def replay_totals(records: DataFrame, threshold: int = CALORIE_THRESHOLD) -> DataFrame:
    """Return each record's update to each running total, without merging consecutive updates."""
    contributions = materialize(compute_total_contributions(records, threshold))
    with_prefix_sums = with_running_aggregates(
        contributions,
        ["topic"],
        ["rec_offset"],
        {"earlier": before(F.sum, col("amount"))},
    )
    running_total = coalesce("earlier", lit(0)) + col("amount")
    return with_prefix_sums.select(
        "topic",
        col("rec_offset").alias("source_offset"),
        *total_record_columns(running_total)
    )


def find_total_decreases(updates: DataFrame) -> DataFrame:
    """Return the updates in which a published total decreased, with the likely ``cause``.

    The cause is "replay" if the record timestamp went backwards, "overflow" if the sign changed,
    and "reset" otherwise. Non-numeric payloads are skipped.
    """
    totals = updates.filter(col("payload").rlike(_TOTAL_PAYLOAD)).select(
        "topic",
        "rec_offset",
        "rec_time",
        col("payload").try_cast("bigint").alias("total"),
    )
    previous = before(F.max, struct("rec_offset", "rec_time", "total"))
    old_total = col("previous.total")
    new_total = col("total")
    cause = (
        when(col("rec_time") < col("previous.rec_time"), "replay")
        .when((new_total < 0) & (old_total >= 0), "overflow")
        .otherwise("reset")
    )
    return (
        with_running_aggregates(
            totals, ["topic"], ["rec_offset"], {"previous": previous}
        )
        .filter(new_total < old_total)
        .select(
            "topic",
            "rec_offset",
            col("previous.rec_offset").alias("previous_offset"),
            old_total.alias("old_total"),
            new_total.alias("new_total"),
            cause.alias("cause"),
        )
    )


def sweep_thresholds(
    records: DataFrame, thresholds: Sequence[int] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Count the drinks below, at and above each threshold, per milk category.

    Calories are clamped to just outside the threshold range and pre-aggregated into counts per
    value, so the individual records are neither duplicated nor shuffled.
    """
    calories = col("calories")
    threshold = col("threshold")
    clamped = greatest(
        least(calories, lit(max(thresholds) + 1)), lit(min(thresholds) - 1)
    )

    def count_drinks(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        filter_valid_records(records, *ROUTER_FIELDS)
        .groupBy(milk_category().alias("category"), clamped.alias("calories"))
        .count()
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("category", "threshold")
        .agg(
            count_drinks(calories < threshold).alias("drinks_below"),
            count_drinks(calories == threshold).alias("drinks_at"),
            count_drinks(calories > threshold).alias("drinks_above"),
            (count_drinks(calories > threshold) / F.sum("count")).alias("share_above"),
        )
    )


def final_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both expected totals after the router has consumed the entire product topic."""
    return compute_running_totals(read_for_parsing(spark, data_dir, PRODUCT_RECORDS))


def running_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of both totals, accumulated in product topic offset order."""
    return replay_totals(read_for_parsing(spark, data_dir, PRODUCT_RECORDS))


def totals_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in stored totals, which indicate state loss, replays or 32-bit overflow."""
    results = read_table(spark, data_dir, RESULT_RECORDS)
    return find_total_decreases(results.filter(col("topic").isin(*TOTAL_TOPICS)))


def calorie_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drinks each milk topic would receive at thresholds from 0 to 600 kcal."""
    return sweep_thresholds(read_for_parsing(spark, data_dir, PRODUCT_RECORDS))
