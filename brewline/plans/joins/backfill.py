"""Backfill the table of latest complete drinks from stored topics, one period at a time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis

from brewline.conventions import JOIN_BOUND
from brewline.functions.times import epoch_millis, duration_millis
from brewline.operators.decode import filter_valid_records, with_fields
from brewline.operators.interval_join import filter_joinable
from brewline.operators.latest_pairs import (
    PAIR_ORDER,
    fetch_payloads,
    latest_pairs,
    merge_payloads,
)
from brewline.operators.routing import JOINER_FIELDS
from brewline.schemas import PRODUCT_FIELDS, PRODUCT_TYPES, to_ddl
from brewline.session import work_folder
from brewline.sources.dataset import DRINKS, NUTRITION, read_for_parsing
from brewline.sources.tables import KeyedTable, Table

_SCHEMA = f"{to_ddl(PRODUCT_TYPES)}, pair_time timestamp, drink_offset bigint, nutrition_offset bigint"


def complete_drinks_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the typed table at ``path`` that keeps each product's latest pair, in any write order."""
    return KeyedTable(Table(spark, path, _SCHEMA), ("product_name",), PAIR_ORDER)


def backfill_range(
    drinks: DataFrame,
    nutrition: DataFrame,
    table: KeyedTable,
    start: datetime | None = None,
    end: datetime | None = None,
    num_periods: int = 2,
    bound: timedelta = JOIN_BOUND,
) -> None:
    """Upsert the latest pairs for drinks sent from ``start`` (inclusive) to ``end`` (exclusive).

    An omitted endpoint defaults to that end of the drinks' time range. The range is split into
    ``num_periods`` equal periods, each committed separately. A pair is assigned to its drink's
    period, and the nutrition lookup extends past the period boundaries by ``bound``, so ranges can
    safely be split, reordered and rerun.
    """
    sent_ms = unix_millis("rec_time")
    min_ms, max_ms = drinks.agg(F.min(sent_ms), F.max(sent_ms)).first()
    if min_ms is None:
        return
    start_ms = min_ms if start is None else max(min_ms, epoch_millis(start))
    end_ms = max_ms + 1 if end is None else min(max_ms + 1, epoch_millis(end))
    period_ms = max(1, -((start_ms - end_ms) // num_periods))
    bound_ms = duration_millis(bound)
    for period_start in range(start_ms, end_ms, period_ms):
        period_end = min(period_start + period_ms, end_ms)
        table.upsert(
            _get_latest_typed_pairs(
                _filter_by_send_time(drinks, period_start, period_end),
                _filter_by_send_time(
                    nutrition, period_start - bound_ms, period_end + bound_ms
                ),
                bound,
            )
        )


def _filter_by_send_time(records: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    start = timestamp_millis(lit(start_ms))
    end = timestamp_millis(lit(end_ms))
    return filter_joinable(records).filter(
        (col("rec_time") >= start) & (col("rec_time") < end)
    )


def _get_latest_typed_pairs(
    drinks: DataFrame, nutrition: DataFrame, bound: timedelta
) -> DataFrame:
    """Select the latest pairs by key and timestamp, then merge the payloads of only those pairs."""
    pairs = latest_pairs(
        filter_valid_records(drinks, *JOINER_FIELDS),
        filter_valid_records(nutrition),
        bound,
    )
    merged = merge_payloads(fetch_payloads(pairs, drinks, nutrition)).drop(
        "product_name"
    )
    return with_fields(merged, *PRODUCT_FIELDS).select(*PRODUCT_FIELDS, *PAIR_ORDER)


def backfill_complete_drinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored topics' full time range and return the latest complete drinks."""
    table = complete_drinks_table(spark, work_folder(spark, "complete-drinks"))
    backfill_range(
        read_for_parsing(spark, data_dir, DRINKS),
        read_for_parsing(spark, data_dir, NUTRITION),
        table,
    )
    return table.read()
