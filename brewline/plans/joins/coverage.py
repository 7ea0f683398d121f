"""Join coverage reports: unmatched records, fan-out and sensitivity to the time bound.

These jobs count pairs without materializing them.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from brewline.conventions import JOIN_BOUND
from brewline.functions.times import duration_millis
from brewline.operators.interval_join import filter_joinable
from brewline.operators.keyed import union_all, union_tagged
from brewline.operators.timeline import count_join_matches, with_gap_to_other_side
from brewline.session import create_literal_df
from brewline.sources.dataset import DRINKS, NUTRITION, read_table

SWEPT_BOUNDS = tuple(timedelta(seconds=seconds) for seconds in (1, 60, 300, 900, 3600))


def explain_unmatched(
    drinks: DataFrame, nutrition: DataFrame, bound: timedelta = JOIN_BOUND
) -> DataFrame:
    """Return the unmatched records from both sides of the join, each with its ``reason``.

    For records outside the join window, ``nearest_gap_ms`` is the time to the nearest record with
    the same key on the other side.
    """
    records = union_tagged({DRINKS: drinks, NUTRITION: nutrition}, "source_table")
    id_columns = ["source_table", "rec_offset", "rec_key"]
    unjoinable = records.filter(isnull("rec_key") | isnull("payload")).select(
        *id_columns,
        when(isnull("rec_key"), "null_key").otherwise("null_payload").alias("reason"),
    )
    gaps = with_gap_to_other_side(
        filter_joinable(records).select(*id_columns, "rec_time"),
        col("source_table") == DRINKS,
    )
    gap = col("gap_ms")
    unmatched = gaps.filter(gap.isNull() | (gap > duration_millis(bound))).select(
        *id_columns,
        when(gap.isNull(), "unknown_key").otherwise("outside_window").alias("reason"),
        gap.alias("nearest_gap_ms"),
    )
    return union_all([unmatched, unjoinable])


def sweep_bounds(
    drinks: DataFrame, nutrition: DataFrame, bounds: Sequence[timedelta] = SWEPT_BOUNDS
) -> DataFrame:
    """Count the pairs, matched records and unmatched records for each of ``bounds``."""
    placeholder_rows = create_literal_df(
        drinks.sparkSession, bound_ms=[duration_millis(bound) for bound in bounds]
    )
    counts = union_all(
        [count_join_matches(drinks, nutrition, bounds), placeholder_rows]
    )
    return (
        counts.groupBy((col("bound_ms") / 1000).cast("int").alias("bound_seconds"))
        .agg(
            _pair_count(),
            _matched_count("drinks", "nutrition").alias("matched_drinks"),
            _matched_count("nutrition", "drinks").alias("matched_nutrition"),
            (F.sum("drinks") - _matched_count("drinks", "nutrition")).alias(
                "unmatched_drinks"
            ),
            (F.sum("nutrition") - _matched_count("nutrition", "drinks")).alias(
                "unmatched_nutrition"
            ),
        )
        .fillna(0)
    )


def coverage_by_key(
    drinks: DataFrame, nutrition: DataFrame, bound: timedelta = JOIN_BOUND
) -> DataFrame:
    """Count the records, pairs, matched drinks and maximum matches per drink for each key."""
    matches_per_drink = when(col("drinks") > 0, col("nutrition_near")).otherwise(0)
    return (
        count_join_matches(drinks, nutrition, [bound])
        .groupBy("rec_key")
        .agg(
            F.sum("drinks").alias("drinks"),
            F.sum("nutrition").alias("nutrition_records"),
            _pair_count(),
            _matched_count("drinks", "nutrition").alias("matched_drinks"),
            F.max(matches_per_drink).alias("most_partners"),
        )
    )


def _pair_count() -> Column:
    return F.sum(col("drinks") * col("nutrition_near")).alias("pairs")


def _matched_count(side: str, other_side: str) -> Column:
    return F.sum(when(col(f"{other_side}_near") > 0, col(side)).otherwise(0))


def _read_join_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, DRINKS), read_table(spark, data_dir, NUTRITION)


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the five-minute join silently drops, with the reason for each."""
    return explain_unmatched(*_read_join_inputs(spark, data_dir))


def join_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match and pair counts for join bounds from one second to one hour."""
    return sweep_bounds(*_read_join_inputs(spark, data_dir))


def join_coverage_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage and fan-out of the drink-nutrition join for each product."""
    return coverage_by_key(*_read_join_inputs(spark, data_dir))
