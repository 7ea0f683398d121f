"""As-of joins, nearest-in-time lookups and match counts, computed without enumerating pairs.

Both topics are unioned into one timeline per key, so the cost grows with the number of records
rather than the number of pairs that a hot key would produce.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_millis,
    when,
)

from brewline.conventions import JOIN_BOUND
from brewline.functions.numbers import floor_div
from brewline.functions.times import duration_millis
from brewline.operators.interval_join import filter_joinable
from brewline.operators.keyed import union_all
from brewline.operators.ordered import (
    RunningAggregate,
    after,
    before,
    with_running_aggregates,
)
from brewline.session import materialize

_BOUNDS_PER_BLOCK = 8


def with_asof_record(
    left: DataFrame, right: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``partner``: the latest same-key ``right`` record at or before each record, or null.

    The struct has ``sent_ms``, ``rec_offset`` and ``value_cols``. Ties on event time are broken
    by the highest offset.
    """
    return _scan_timeline(
        left, right, value_cols, {"partner": before(F.max, col("_other"))}
    )


def with_nearest_record(
    left: DataFrame,
    right: DataFrame,
    value_cols: Sequence[str],
    bound: timedelta = JOIN_BOUND,
) -> DataFrame:
    """Like ``with_asof_record``, but match the nearest record in either direction within ``bound``."""
    right_record = col("_other")
    earliest_first = right_record.withField("sent_ms", -right_record["sent_ms"])
    running_aggs = {
        "_earlier": before(F.max, right_record),
        "_later": after(F.max, earliest_first),
    }
    scanned = _scan_timeline(left, right, value_cols, running_aggs)

    def rank_by_proximity(candidate: Column) -> Column:
        gap_ms = F.abs(candidate["sent_ms"] - unix_millis("rec_time"))
        sort_cols = [
            (-gap_ms).alias("closeness"),
            candidate["rec_offset"].alias("arrival"),
        ]
        return when(
            gap_ms <= duration_millis(bound),
            struct(*sort_cols, candidate.alias("record")),
        )

    next_record = col("_later").withField("sent_ms", -col("_later.sent_ms"))
    nearest = greatest(
        rank_by_proximity(col("_earlier")), rank_by_proximity(next_record)
    )
    return scanned.withColumn("partner", nearest["record"]).drop("_earlier", "_later")


def with_gap_to_other_side(records: DataFrame, is_drink: Column) -> DataFrame:
    """Add ``gap_ms``: the time to the nearest same-key record on the other join side, or null."""
    timeline = records.withColumns(
        {"_sent": unix_millis("rec_time"), "_side": is_drink.cast("int")}
    )
    event_ms, side = col("_sent"), col("_side")
    running_aggs, gaps = {}, []
    for side_id in (0, 1):
        side_event_ms = when(side == side_id, event_ms)
        running_aggs[f"_before_{side_id}"] = before(F.max, side_event_ms)
        running_aggs[f"_after_{side_id}"] = after(F.min, side_event_ms)
        gaps.append(
            least(
                event_ms - col(f"_before_{side_id}"),
                col(f"_after_{side_id}") - event_ms,
            )
        )
    scanned = with_running_aggregates(
        timeline, ["rec_key"], ["_sent", "_side", "rec_offset"], running_aggs
    )
    return scanned.select(*records.columns, get(array(*gaps), 1 - side).alias("gap_ms"))


def count_join_matches(
    drinks: DataFrame, nutrition: DataFrame, bounds: Sequence[timedelta]
) -> DataFrame:
    """For each key, event time and ``bound_ms``, count the records at that time and within the bound.

    The counts are ``drinks``, ``nutrition``, ``drinks_near`` and ``nutrition_near``. Records are
    pre-aggregated per millisecond and then partitioned into time blocks that overlap by the widest
    bound, so the block length limits the size of a window partition regardless of key skew.
    """
    event_ms = unix_millis("rec_time").alias("sent")
    sides = {"drinks": drinks, "nutrition": nutrition}
    counts_per_ms = (
        union_all(
            filter_joinable(records).select("rec_key", event_ms, lit(True).alias(side))
            for side, records in sides.items()
        )
        .groupBy("rec_key", "sent")
        .agg(*(F.count(side).alias(side) for side in sides))
    )

    max_bound_ms = duration_millis(max(bounds))
    block_window = Window.partitionBy("rec_key", "block").orderBy("sent")

    def block_at(shift_ms: int) -> Column:
        return floor_div(col("sent") + shift_ms, _BOUNDS_PER_BLOCK * max_bound_ms + 1)

    def count_up_to(side: str, shift_ms: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, shift_ms)
        return coalesce(F.sum(side).over(frame), lit(0))

    def count_within(bound_ms: int) -> Column:
        counts = {
            side: count_up_to(side, bound_ms) - count_up_to(side, -bound_ms - 1)
            for side in sides
        }
        count_cols = (count.alias(f"{side}_near") for side, count in counts.items())
        return struct(lit(bound_ms).alias("bound_ms"), *count_cols)

    return (
        counts_per_ms.withColumn(
            "block", explode(sequence(block_at(-max_bound_ms), block_at(max_bound_ms)))
        )
        .withColumn(
            "near", array(*(count_within(duration_millis(bound)) for bound in bounds))
        )
        .filter(col("block") == block_at(0))
        .select("rec_key", *sides, inline("near"))
    )


def _scan_timeline(
    left: DataFrame,
    right: DataFrame,
    value_cols: Sequence[str],
    running_aggs: dict[str, RunningAggregate],
) -> DataFrame:
    event_ms = unix_millis("rec_time")
    right_record = struct(event_ms.alias("sent_ms"), "rec_offset", *value_cols).alias(
        "_other"
    )
    keyed_right = right.dropna(subset="rec_key").select(
        "rec_key", "rec_offset", "rec_time", right_record
    )
    is_left = col("_other").isNull()
    timeline = union_all([left, keyed_right]).withColumns(
        {"_sent": event_ms, "_turn": is_left.cast("int")}
    )
    scanned = with_running_aggregates(
        materialize(timeline),
        ["rec_key"],
        ["_sent", "_turn", "rec_offset"],
        running_aggs,
    )
    return scanned.filter(is_left).select(*left.columns, *running_aggs)
