"""Windowed aggregations over the drink stream: hourly totals, trending products and sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, session_window
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.drinks import is_high, exceeds_calorie_threshold, milk_category
from brewline.functions.times import duration, utc_hour
from brewline.operators.decode import filter_valid_records, with_fields
from brewline.operators.interval_join import filter_joinable
from brewline.operators.keyed import top_n_per_key
from brewline.operators.lateness import (
    WATERMARK_SHIFT,
    restore_event_time,
    with_watermark,
)
from brewline.session import work_folder
from brewline.sources.dataset import DRINKS, stream_table
from brewline.sources.tables import KeyedTable, Table, new_table
from brewline.streaming.replay import replay_table
from brewline.streaming.runner import Run, new_run

RANKING_SCHEMA = "window_start timestamp, place int, product_name string, drinks bigint"
SESSION_SCHEMA = "rec_key string, first_time timestamp, last_time timestamp, records bigint, max_calories int"
_HOURLY_SCHEMA = "hour_start timestamp, category string, drinks bigint, over_200 bigint, total_calories bigint"

# Watermark delay: how long a window stays open for out-of-order records.
GRACE_PERIOD = timedelta(minutes=10)


def hourly_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the hourly totals table at ``path``.

    Counts only increase, so the row with the highest count is the latest version.
    """
    return KeyedTable(
        Table(spark, path, _HOURLY_SCHEMA), ("hour_start", "category"), ("drinks",)
    )


def start_hourly_totals(
    drinks: DataFrame, table: KeyedTable, run: Run
) -> list[StreamingQuery]:
    """Upsert the totals changed by each micro-batch, keyed by UTC hour and milk category.

    There is no watermark, so arbitrarily late records still update their hour. State grows by
    three rows per hour.
    """
    totals_df = (
        filter_valid_records(drinks, "milk", "calories")
        .groupBy(
            utc_hour(col("rec_time")).alias("hour_start"),
            milk_category().alias("category"),
        )
        .agg(
            count("*").alias("drinks"),
            count_if(exceeds_calorie_threshold()).alias("over_200"),
            F.sum("calories").alias("total_calories"),
        )
    )
    return run.catch_up(run.each_batch("hours", totals_df, table.upsert, "update"))


def start_trending(
    drinks: DataFrame,
    rankings: Table,
    run: Run,
    places: int = 5,
    length: timedelta = timedelta(hours=24),
    step: timedelta = timedelta(hours=6),
) -> list[StreamingQuery]:
    """Append the top high-calorie products by record count as each sliding window closes.

    All counts for a window are emitted in the same micro-batch, so each ranking is final.
    """
    window = F.window(
        "rec_time", *map(duration, (length, step, WATERMARK_SHIFT % step))
    )
    counts_df = (
        filter_valid_records(
            with_watermark(drinks, GRACE_PERIOD), "product_name", "calories"
        )
        .filter(is_high())
        .groupBy(window, "product_name")
        .agg(count("*").alias("drinks"))
        .select(
            restore_event_time("window.start").alias("window_start"),
            "product_name",
            "drinks",
        )
    )

    def write_rankings(batch_df: DataFrame, batch_tag: str) -> None:
        order_by = [desc("drinks"), "product_name"]
        rankings.append(
            top_n_per_key(batch_df, ["window_start"], order_by, places), batch_tag
        )

    return run.catch_up(run.each_batch("windows", counts_df, write_rankings))


def start_sessions(
    drinks: DataFrame, sessions: Table, run: Run, gap: timedelta = timedelta(minutes=5)
) -> list[StreamingQuery]:
    """Append each key's closed session windows. Records exactly ``gap`` apart share a session."""
    sessions_df = (
        with_fields(filter_joinable(with_watermark(drinks, GRACE_PERIOD)), "calories")
        .groupBy("rec_key", session_window("rec_time", duration(gap)))
        .agg(
            restore_event_time(F.min("rec_time")).alias("first_time"),
            restore_event_time(F.max("rec_time")).alias("last_time"),
            count("*").alias("records"),
            F.max("calories").alias("max_calories"),
        )
        .drop("session_window")
    )
    return run.catch_up(run.each_batch("sessions", sessions_df, sessions.append))


def stream_hourly_milk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored drinks in arbitrary order and return the hourly totals."""
    table = hourly_totals_table(spark, work_folder(spark, "hourly-totals"))
    start_hourly_totals(
        stream_table(spark, data_dir, DRINKS), table, new_run(spark, "hours")
    )
    return table.read()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five high-calorie products per 24-hour window, sliding every six hours."""
    rankings = new_table(spark, "trending", RANKING_SCHEMA)
    replay_table(
        spark,
        data_dir,
        DRINKS,
        partial(start_trending, rankings=rankings),
        by_time=True,
    )
    return rankings.read()


def stream_product_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sessions, split by more than five minutes of inactivity."""
    sessions = new_table(spark, "sessions", SESSION_SCHEMA)
    replay_table(
        spark,
        data_dir,
        DRINKS,
        partial(start_sessions, sessions=sessions),
        by_time=True,
    )
    return sessions.read()
