"""Find each product's latest drink and nutrition pair without computing the full join.

A hot key produces a pair for every drink and each nutrition record in its window, but only one
pair per product is needed. Pairs are ordered by their later event time, then drink offset, then
nutrition offset. A drink's best match is therefore the record in its window with the *latest event
time*, if that is after the drink's; otherwise all matches tie on time and the *highest offset* is
chosen. Both are maxima over the window, and a window is a suffix of one time bucket plus a prefix
of the next, so running maxima within the buckets compute them with linear work.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    unix_millis,
    when,
)

from brewline.conventions import JOIN_BOUND
from brewline.functions.times import duration_millis
from brewline.operators.decode import with_members
from brewline.operators.interval_join import time_bucket
from brewline.operators.keyed import latest_per_key, union_all
from brewline.operators.merging import merge_inputs, with_merged_payload

PAIR_ORDER = ("pair_time", "drink_offset", "nutrition_offset")
FETCHED_PAIR_SCHEMA = (
    "product_name string, pair_time timestamp, drink_offset bigint, nutrition_offset bigint, "
    "drink_payload string, nutrition_payload string"
)

# Sort order for events with equal timestamps, which makes both window bounds inclusive.
_WINDOW_OPENS, _NUTRITION, _WINDOW_CLOSES = range(3)


def latest_pairs(
    drinks: DataFrame, nutrition: DataFrame, bound: timedelta = JOIN_BOUND
) -> DataFrame:
    """Return the ``PAIR_ORDER`` columns of the latest pair for each ``product_name`` in ``drinks``.

    Both inputs must have non-null keys. Among records in the same millisecond only the highest
    offset can be chosen, so they are deduplicated first, bounding a product's rows per time bucket.
    """
    event_ms = unix_millis("rec_time")
    bound_ms = duration_millis(bound)
    record_cols = ["rec_key", "rec_offset", "rec_time"]
    endpoints = array(
        _sweep_event(event_ms - bound_ms, _WINDOW_OPENS),
        _sweep_event(event_ms + bound_ms, _WINDOW_CLOSES),
    )
    sweep_events = [
        drinks.select(*record_cols, "product_name", inline(endpoints)),
        nutrition.select(
            *record_cols, event_ms.alias("at"), lit(_NUTRITION).alias("kind")
        ),
    ]
    timeline = (
        union_all(sweep_events)
        .groupBy("rec_key", "rec_time", "product_name", "at", "kind")
        .agg(F.max("rec_offset").alias("rec_offset"))
        .withColumn("cell", time_bucket(col("at"), bound))
    )

    matches = array(
        _max_in_window(["rec_time", "rec_offset"], bound),
        _max_in_window(["rec_offset", "rec_time"], bound),
    )
    candidates = (
        timeline.withColumn("partners", matches)
        .filter(col("kind") != _NUTRITION)
        .select("product_name", "rec_time", "rec_offset", inline("partners"))
        .filter(isnotnull("nutrition_offset"))
        .select(
            "product_name",
            greatest("rec_time", "nutrition_time").alias("pair_time"),
            col("rec_offset").alias("drink_offset"),
            "nutrition_offset",
        )
    )
    return latest_per_key(candidates, ["product_name"], PAIR_ORDER)


def fetch_payloads(
    pairs: DataFrame, drinks: DataFrame, nutrition: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join on offset to add ``drink_payload``, ``nutrition_payload`` and prefixed ``extra_cols``."""
    for side, records in {"drink": drinks, "nutrition": nutrition}.items():
        aliases = [f"{side}_{name}" for name in ("offset", "payload", *extra_cols)]
        pairs = pairs.join(
            records.select("rec_offset", "payload", *extra_cols).toDF(*aliases),
            aliases[0],
        )
    return pairs


def merge_payloads(pairs: DataFrame) -> DataFrame:
    """Return each pair's ``product_name``, ``PAIR_ORDER`` columns and merged ``payload``."""
    for side in ("drink", "nutrition"):
        decoded = with_members(pairs.withColumn("payload", col(f"{side}_payload")))
        pairs = decoded.select(*pairs.columns, *merge_inputs(side))
    merged = with_merged_payload(pairs)
    return merged.select("product_name", *PAIR_ORDER, col("merged").alias("payload"))


def _sweep_event(time_ms: Column, kind: int) -> Column:
    return struct(time_ms.alias("at"), lit(kind).alias("kind"))


def _max_in_window(order: Sequence[str], bound: timedelta) -> Column:
    """Return the last in-window nutrition record by ``order`` in each window endpoint's time bucket."""
    bucket_window = Window.partitionBy("rec_key", "cell")
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    maximum = F.max(when(col("kind") == _NUTRITION, struct(*order)))
    suffix_max = maximum.over(bucket_window.orderBy(desc("at"), desc("kind")))
    prefix_max = maximum.over(bucket_window.orderBy("at", "kind"))
    record = when(col("kind") == _WINDOW_OPENS, suffix_max).otherwise(prefix_max)
    return struct(
        record["rec_time"].alias("nutrition_time"),
        record["rec_offset"].alias("nutrition_offset"),
    )
