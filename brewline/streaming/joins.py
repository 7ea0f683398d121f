"""Stream-stream joins that publish every pair, with state bounded by watermarks."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from brewline.conventions import DRINKS_TOPIC, JOIN_BOUND, NUTRITION_TOPIC
from brewline.operators.decode import unpack_payload, with_fields
from brewline.operators.interval_join import plan_lanes
from brewline.operators.keyed import union_all
from brewline.operators.lateness import is_late, with_stream_time
from brewline.session import cached
from brewline.sources.dataset import JOIN_INPUTS
from brewline.sources.tables import Table
from brewline.sources.topics import Topics, new_topics
from brewline.streaming.handover import StagingTable
from brewline.streaming.lanes import get_or_create_salt_plan
from brewline.streaming.pairing import StreamIntervalJoin, summarise_progress
from brewline.streaming.replay import replay, stored_topics
from brewline.streaming.runner import Run, new_run

PAIRS_TOPIC = "drink-nutrition-pairs"
OUTER_PAIRS_TOPIC = "drinks-with-any-nutrition"

_PAIR_TYPES = {"drink_offset": "bigint", "nutrition_offset": "bigint"}
_OUTER_PAIR_TYPES = _PAIR_TYPES | {"calories": "int", "sugar_g": "double"}
_LATENESS_SCHEMA = (
    "topic string, stream_time timestamp, records bigint, dropped_late bigint"
)


def start_join_without_grace(
    topics: Topics,
    run: Run,
    target: str = PAIRS_TOPIC,
    bound: timedelta = JOIN_BOUND,
    lanes: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Publish the offsets of every matched pair to ``target``, dropping late records.

    A watermark only advances between batches, so what it drops depends on batch size. The first
    query therefore filters late records using per-record stream time, and counts them in
    ``lateness_report``. The rest are joined as described in the ``pairing`` module. The second
    query holds the state for open windows and uses its watermark only for state eviction.
    """

    def add_stream_time(batch: DataFrame, previous_report: DataFrame) -> DataFrame:
        return with_stream_time(batch, "topic", previous_report)

    incoming = _select_join_columns(topics.stream(DRINKS_TOPIC, NUTRITION_TOPIC))
    join = StreamIntervalJoin(bound, _resolve_salt_plan(topics, run, bound, lanes))
    return _start_pairing(incoming, add_stream_time, join, topics, run, target)


def _select_join_columns(records: DataFrame, *fields: str) -> DataFrame:
    is_tombstone = isnull("payload").alias("deleted")
    return records.select(
        "topic", "rec_offset", "rec_time", "rec_key", is_tombstone, *fields
    )


def _start_pairing(
    incoming: DataFrame,
    add_stream_time: Callable[[DataFrame, DataFrame], DataFrame],
    join: StreamIntervalJoin,
    topics: Topics,
    run: Run,
    target: str,
) -> list[StreamingQuery]:
    """Start the late-record filter query and the join query.

    ``add_stream_time`` adds ``stream_time`` to a batch, given the previous lateness report.
    """
    staging = StagingTable(topics.spark, run, "on-time", join.schema)
    report = lateness_report(topics.spark, run)

    def stage_on_time_records(batch: DataFrame, tag: str) -> None:
        previous_report = report.read(before=tag)
        with cached(add_stream_time(batch, previous_report)) as records:
            report.replace(
                _update_lateness_report(previous_report, records, join.bound), tag
            )
            on_time = records.filter(~is_late(join.bound)).drop("stream_time")
            before = summarise_progress(previous_report)
            after = summarise_progress(report.read())
            staging.table.append(join.settle(on_time, before, after), tag)

    def publish_pairs(pairs: DataFrame, tag: str) -> None:
        topics.publish(pairs, target, tag)

    results = join.results(staging.stream)
    filter_query = run.each_batch("gate", incoming, stage_on_time_records)
    return staging.continue_with(filter_query, "pairs", results, publish_pairs)


def lateness_report(spark: SparkSession, run: Run) -> Table:
    """Return a join's table of stream time, record count and late-record count per input topic."""
    return run.state_table(spark, "lateness", _LATENESS_SCHEMA)


def _update_lateness_report(
    previous_report: DataFrame, records: DataFrame, bound: timedelta
) -> DataFrame:
    batch_metrics = records.select(
        "topic",
        col("rec_time").alias("stream_time"),
        lit(1).alias("records"),
        is_late(bound).cast("int").alias("dropped_late"),
    )
    return (
        union_all([batch_metrics, previous_report])
        .groupBy("topic")
        .agg(
            F.max("stream_time").alias("stream_time"),
            F.sum("records").alias("records"),
            F.sum("dropped_late").alias("dropped_late"),
        )
    )


def start_outer_join(
    topics: Topics,
    run: Run,
    target: str = OUTER_PAIRS_TOPIC,
    bound: timedelta = JOIN_BOUND,
    lanes: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Start a left outer join of drinks with nutrition records.

    Pairs are published as they match, and an unmatched drink once its window closes. Windows close
    on the slower input's stream time, which advances between batches. A record that lags it by
    more than the window width is dropped and counted in ``lateness_report``.
    """

    def add_stream_time(batch: DataFrame, previous_report: DataFrame) -> DataFrame:
        min_stream_time = lit(summarise_progress(previous_report).slower).cast("bigint")
        return batch.withColumn("stream_time", timestamp_micros(min_stream_time))

    def read_side(topic: str, field: str) -> DataFrame:
        return _select_join_columns(with_fields(topics.stream(topic), field), field)

    incoming = union_all(
        [read_side(DRINKS_TOPIC, "calories"), read_side(NUTRITION_TOPIC, "sugar_g")]
    )
    lanes = _resolve_salt_plan(topics, run, bound, lanes)
    join = StreamIntervalJoin(
        bound, lanes, "left", "drink_time", ["calories"], ["sugar_g"]
    )
    return _start_pairing(incoming, add_stream_time, join, topics, run, target)


def _resolve_salt_plan(
    topics: Topics, run: Run, bound: timedelta, provided_plan: DataFrame | None
) -> DataFrame | None:
    def build_plan() -> DataFrame:
        return plan_lanes(
            topics.read(DRINKS_TOPIC), topics.read(NUTRITION_TOPIC), bound
        )

    return get_or_create_salt_plan(topics.spark, run, provided_plan, build_plan)


def stream_join_no_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topics in arrival order and return the pairs the streaming join emits."""
    topics = new_topics(spark, "no-grace")
    run = new_run(spark, "no-grace")
    inputs = stored_topics(spark, data_dir, *JOIN_INPUTS)
    start_job = partial(
        start_join_without_grace, topics, run, lanes=plan_lanes(*inputs.values())
    )
    replay(inputs, topics, start_job)
    pairs = unpack_payload(topics.read(PAIRS_TOPIC), _PAIR_TYPES)
    return pairs.select(*_PAIR_TYPES, "rec_key", col("rec_time").alias("pair_time"))


def stream_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming left outer join of the stored drink and nutrition records."""
    topics = new_topics(spark, "outer-join")
    run = new_run(spark, "outer-join")
    inputs = stored_topics(spark, data_dir, *JOIN_INPUTS)
    start_job = partial(
        start_outer_join, topics, run, lanes=plan_lanes(*inputs.values())
    )
    replay(inputs, topics, start_job, by_time=True, close=True)
    return unpack_payload(topics.read(OUTER_PAIRS_TOPIC), _OUTER_PAIR_TYPES).select(
        *_PAIR_TYPES,
        "rec_key",
        col("rec_time").alias("drink_time"),
        "calories",
        "sugar_g"
    )
