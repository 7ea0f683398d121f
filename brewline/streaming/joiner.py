"""The joiner job: routes drinks by calorie band and maintains each product's latest joined record.

Only one pair per product is needed, but a stream-stream join would first produce every pair, which
is quadratic for a hot key. Instead, a streaming aggregation buffers records in Spark's state store
by key and time bucket until the watermark expires the bucket. Only the buckets that overlap a new
record's join window are read back, and ``latest_pairs`` runs over them in linear time. A second
query tracks the latest pair per product and publishes its updates.

In column names, ``cell`` is the time bucket and ``lane`` is the salt bucket.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    current_timestamp,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from brewline.conventions import (
    BAND_TOPICS,
    CALORIE_THRESHOLD,
    DRINKS_TOPIC,
    JOIN_BOUND,
    JOINED_TOPIC,
    NUTRITION_TOPIC,
    dead_letter_topic,
)
from brewline.functions.checks import ERROR_FIELD_TYPES
from brewline.functions.drinks import band_topic
from brewline.functions.numbers import floor_div
from brewline.functions.times import duration_millis
from brewline.operators.decode import with_fields, with_required_fields
from brewline.operators.interval_join import plan_time_bucket_salting, with_salt_buckets
from brewline.operators.keyed import latest_per_key, union_all
from brewline.operators.lateness import restore_event_time, window_width, with_watermark
from brewline.operators.latest_pairs import (
    FETCHED_PAIR_SCHEMA,
    PAIR_ORDER,
    fetch_payloads,
    latest_pairs,
    merge_payloads,
)
from brewline.operators.routing import JOINER_FIELDS
from brewline.schemas import RECORD_FIELDS
from brewline.session import cached
from brewline.sources.dataset import JOIN_INPUTS
from brewline.sources.topics import Topics, new_topics
from brewline.streaming.handover import StagingTable
from brewline.streaming.lanes import get_or_create_salt_plan
from brewline.streaming.replay import replay, stored_topics
from brewline.streaming.runner import Run, new_run

# Headers on a joined record that identify its two source records.
SOURCE_HEADERS = {"drink_offset": "bigint", "nutrition_offset": "bigint"}

LATE = "late"

# A no-data batch would only evict expired time buckets, which the next batch with data does anyway.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class Joiner:
    """The joiner job, configured with its topics and limits.

    Both inputs advance a shared watermark, so state is evicted even while one of them is idle. A
    record that lags stream time by at most the join window's width plus ``grace`` always finds all
    its matches; set a grace period if one input may lag. A record whose window overlaps an expired
    time bucket is *late*: it is still routed by calorie band and joined with the remaining state,
    and is also dead-lettered with that reason. ``lanes`` is the salt plan that splits the time
    buckets of hot keys.
    """

    topics: Topics
    run: Run
    drinks: str = DRINKS_TOPIC
    nutrition: str = NUTRITION_TOPIC
    joined: str = JOINED_TOPIC
    threshold: int = CALORIE_THRESHOLD
    bound: timedelta = JOIN_BOUND
    grace: timedelta = timedelta()
    lanes: DataFrame | None = None

    def start(self) -> list[StreamingQuery]:
        """Start the pairing query and, once it has caught up, the publishing query."""
        pairing_query = self.run.each_batch(
            "pairing",
            self._batches,
            self._split_and_pair,
            "update",
            _DISABLE_NO_DATA_BATCHES,
        )
        return self._candidates().continue_with(
            pairing_query, "latest", self._updates, self._publish, "update"
        )

    @cached_property
    def _batches(self) -> DataFrame:
        """New records from both inputs, plus buffered records from the affected time buckets."""
        drinks = with_required_fields(self.topics.stream(self.drinks), *JOINER_FIELDS)
        incoming = union_all(
            [drinks, with_required_fields(self.topics.stream(self.nutrition))]
        )
        return union_all([incoming, self._touched_cells(incoming)])

    @cached_property
    def _updates(self) -> DataFrame:
        latest = latest_per_key(
            self._candidates().stream(), ["product_name"], PAIR_ORDER
        )
        return merge_payloads(latest)

    def _candidates(self) -> StagingTable:
        return StagingTable(
            self.topics.spark, self.run, "candidates", FETCHED_PAIR_SCHEMA
        )

    def _split_and_pair(self, batch: DataFrame, tag: str) -> None:
        """Route a batch's new records and stage its candidate pairs.

        A background thread plans the pairs while the batch is computed, then writes them
        concurrently with the routed records.
        """
        with_query_context = inheritable_thread_target(batch.sparkSession)
        with cached(batch), ThreadPoolExecutor(1) as pool:
            pairs_future = pool.submit(self._new_latest_pairs, batch)
            # This materializes the cache, so the two writes don't both hit the state store.
            routed = self._split(batch)
            append = with_query_context(self._candidates().table.append)
            append_future = pool.submit(lambda: append(pairs_future.result(), tag))
            self.topics.forward(routed, tag)
            append_future.result()

    def _touched_cells(self, incoming: DataFrame) -> DataFrame:
        """Return ``cell_start`` and previously buffered records per affected open time bucket."""
        salt_plan = get_or_create_salt_plan(
            self.topics.spark, self.run, self.lanes, self._plan_lanes
        )
        width = max(window_width(self.bound), timedelta(milliseconds=1))

        def time_bucket(shift: timedelta) -> Column:
            return floor_div(
                unix_millis("rec_time") + duration_millis(shift), duration_millis(width)
            )

        # Each record fans out to every salt of the time buckets its window overlaps, but is stored
        # in only one. The batch timestamp, stable across retries, separates new records from old.
        record = struct(
            *RECORD_FIELDS, "product_name", current_timestamp().alias("arrived")
        )
        is_own_salt = col("lane") == pmod(F.hash("rec_offset"), "lanes")
        exploded = (
            with_salt_buckets(incoming.filter(_is_joinable()), salt_plan)
            .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
            .withColumn(
                "cell",
                explode(sequence(time_bucket(-self.bound), time_bucket(self.bound))),
            )
            .select(
                "rec_key",
                "lane",
                timestamp_millis(col("cell") * duration_millis(width)).alias(
                    "rec_time"
                ),
                when(
                    is_own_salt & (col("cell") == time_bucket(timedelta())), record
                ).alias("record"),
            )
        )
        watermark_delay = width * (2 + math.ceil(self.grace / width))
        grouped = with_watermark(exploded, watermark_delay).groupBy(
            "rec_key", "lane", "rec_time"
        )
        buffered = grouped.agg(collect_list("record").alias("held"))
        prior_records = F.filter("held", lambda x: x["arrived"] != current_timestamp())
        return buffered.select(
            restore_event_time("rec_time").alias("cell_start"),
            inline_outer(prior_records),
        )

    def _plan_lanes(self) -> DataFrame:
        return plan_time_bucket_salting(
            *map(self.topics.read, (self.drinks, self.nutrition)), self.bound
        )

    def _split(self, batch: DataFrame) -> DataFrame:
        """Assign new records to their calorie band and dead-letter topics.

        A drink with calories but no name goes to both, because it can be routed but not joined.
        """
        # The batch includes every open time bucket that a record's window overlaps, so any earlier
        # bucket has expired.
        min_open_start = batch.agg(unix_micros(F.min("cell_start"))).first()[0]
        window_start = unix_micros("rec_time") - self.bound // timedelta(microseconds=1)
        is_late = _is_joinable() & (
            lit(True) if min_open_start is None else window_start < min_open_start
        )
        dlq_topic = when(
            col("topic") == self.drinks, dead_letter_topic(self.drinks)
        ).otherwise(dead_letter_topic(self.nutrition))
        destinations = array(
            when(isnotnull("calories"), band_topic(self.threshold)),
            when(isnotnull("reason"), dlq_topic),
        )
        incoming = batch.filter(isnull("cell_start"))
        flagged = incoming.withColumn(
            "reason", when(is_late, LATE).otherwise(col("reason"))
        )
        routed = flagged.withColumn("topic", explode(destinations)).filter(
            isnotnull("topic")
        )
        return routed.select(*RECORD_FIELDS, *ERROR_FIELD_TYPES)

    def _new_latest_pairs(self, batch: DataFrame) -> DataFrame:
        """Return the latest pairs that include at least one new record.

        A latest pair of two previously buffered records was already seen in an earlier batch.
        """
        joinable = batch.filter(_is_joinable()).withColumn(
            "is_new", isnull("cell_start")
        )
        sides = [
            joinable.filter(col("topic") == name)
            for name in (self.drinks, self.nutrition)
        ]
        pairs = fetch_payloads(latest_pairs(*sides, self.bound), *sides, "is_new")
        return pairs.filter("drink_is_new OR nutrition_is_new")

    def _publish(self, latest: DataFrame, tag: str) -> None:
        records = latest.withColumnsRenamed(
            {"product_name": "rec_key", "pair_time": "rec_time"}
        )
        self.topics.publish(records, self.joined, tag)


def current_complete_drinks(
    topics: Topics, joined_topic: str = JOINED_TOPIC
) -> DataFrame:
    """Return the latest record for each product in the joined topic."""
    return latest_per_key(
        topics.read(joined_topic, headers=SOURCE_HEADERS), ["rec_key"], ["rec_offset"]
    )


def split_join_latest_stream(
    spark: SparkSession, data_dir: str, parts: int | None = None
) -> DataFrame:
    """Replay both inputs and return the calorie topics and each product's latest joined record."""
    topics = new_topics(spark, "joiner")
    inputs = stored_topics(spark, data_dir, *JOIN_INPUTS)
    salt_plan = plan_time_bucket_salting(*inputs.values(), JOIN_BOUND)
    joiner = Joiner(topics, new_run(spark, "joiner"), lanes=salt_plan)
    replay(inputs, topics, joiner.start, by_time=True, parts=parts)
    routed = topics.read(*BAND_TOPICS).withColumnRenamed("rec_offset", "drink_offset")
    results = union_all([routed, current_complete_drinks(topics)])
    projected = results.select("topic", *SOURCE_HEADERS, "rec_key", "payload")
    return with_fields(projected, "join_id", "calories", "sugar_g").drop("is_object")


def _is_joinable() -> Column:
    return isnull("reason") & isnotnull("rec_key")
