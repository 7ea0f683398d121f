"""Streaming jobs that track the latest record per key or variant."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from brewline.conventions import CALORIE_THRESHOLD, DRINKS_TOPIC, NUTRITION_TOPIC
from brewline.functions.drinks import (
    calorie_band,
    is_high,
    exceeds_calorie_threshold,
    milk_category,
)
from brewline.functions.payloads import encode
from brewline.operators.decode import filter_valid_records, unpack_payload, with_fields
from brewline.operators.keyed import latest_per_key, union_all
from brewline.operators.ordered import before, with_running_aggregates
from brewline.schemas import PRODUCT_TYPES, VARIANT_FIELDS, to_ddl
from brewline.session import cached, work_folder
from brewline.sources.dataset import (
    DRINKS,
    PRODUCT_RECORDS,
    StoredTopics,
    read_table,
    stream_table,
)
from brewline.sources.tables import KeyedTable, Table
from brewline.sources.topics import Topics, TopicSource, new_topics
from brewline.streaming.replay import replay_table
from brewline.streaming.runner import Run, new_run
from brewline.streaming.variants import (
    LAST_RECORD_TYPES,
    get_or_init_bucket_count,
    last_record_changes,
)

MILK_TOTALS_TOPIC = "current-milk-totals"
ALERTS_TOPIC = "calorie-band-alerts"

_VARIANT_TYPES = {name: PRODUCT_TYPES[name] for name in VARIANT_FIELDS}
_TOTAL_TYPES = dict.fromkeys(("variants", "over_200", "total_calories"), "bigint")
_ALERT_TYPES = _VARIANT_TYPES | {
    "old_calories": "int",
    "new_calories": "int",
    "new_band": "string",
}
_CURRENT_SCHEMA = (
    "rec_key string, drink_offset bigint, milk int, calories int, "
    "nutrition_offset bigint, sugar_g double, caffeine_mg int, revision bigint"
)


def current_products_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at ``path`` that ``start_current_products`` maintains."""
    return KeyedTable(
        Table(spark, path, _CURRENT_SCHEMA),
        keys=("rec_key",),
        order=("revision",),
        deleted="drink_offset IS NULL AND nutrition_offset IS NULL",
    )


def start_current_products(
    topics: TopicSource, table: KeyedTable, run: Run
) -> list[StreamingQuery]:
    """Upsert the latest drink and nutrition record for each key into ``table``.

    Each side is ordered by event time, so an older record that arrives late has no effect. A
    tombstone nulls out its side, and a key is deleted once both sides are null.
    """
    sides = ("drink", "nutrition")
    read_stream = partial(topics.stream, any_order=True)
    drinks = _versions(read_stream(DRINKS_TOPIC), "drink", "milk", "calories")
    nutrition = _versions(
        read_stream(NUTRITION_TOPIC), "nutrition", "sugar_g", "caffeine_mg"
    )
    current = (
        union_all([drinks, nutrition])
        .groupBy("rec_key")
        .agg(*(F.max(side).alias(side) for side in sides), count("*").alias("revision"))
        .select("rec_key", *(f"{side}.contents.*" for side in sides), "revision")
    )
    return run.catch_up(run.each_batch("current", current, table.upsert, "update"))


def _versions(records: DataFrame, side: str, *fields: str) -> DataFrame:
    """Wrap each JSON object or tombstone in a struct that sorts by event time, then offset.

    Tombstones have null ``contents``.
    """
    contents = struct(col("rec_offset").alias(f"{side}_offset"), *fields)
    version = struct(
        "rec_time", "rec_offset", when(col("is_object"), contents).alias("contents")
    )
    decoded = with_fields(records.filter(isnotnull("rec_key")), *fields)
    return decoded.filter("is_object OR payload IS NULL").select(
        "rec_key", version.alias(side)
    )


def start_current_totals(
    records: DataFrame,
    topics: Topics,
    run: Run,
    target: str = MILK_TOTALS_TOPIC,
    expected_records: int | None = None,
) -> list[StreamingQuery]:
    """Publish totals per milk category, counting only the latest record of each variant.

    A newer record retracts the previous one's contribution, so republishing a table leaves the
    totals unchanged. Pass ``expected_records`` to size the state and speed up a large backlog.
    """
    totals = run.state_table(
        topics.spark, "totals", to_ddl({"rec_key": "string"} | _TOTAL_TYPES)
    )

    def update_totals(changes: DataFrame, tag: str) -> None:
        combined = union_all([totals.read(before=tag), _milk_total_deltas(changes)])
        sums = (F.sum(name).alias(name) for name in _TOTAL_TYPES)
        totals.replace(combined.groupBy("rec_key").agg(*sums), tag)
        updates = totals.read().select("rec_key", encode(_TOTAL_TYPES).alias("payload"))
        topics.publish(updates, target, tag)

    num_buckets = get_or_init_bucket_count(topics.spark, run, expected_records)
    changes = last_record_changes(
        filter_valid_records(records, *VARIANT_FIELDS, "calories"), num_buckets
    )
    return run.catch_up(run.each_batch("variants", changes, update_totals, "update"))


def _milk_total_deltas(changes: DataFrame) -> DataFrame:
    sign = col("sign").cast("bigint")
    return changes.select(
        milk_category().alias("rec_key"),
        sign.alias("variants"),
        (exceeds_calorie_threshold().cast("int") * sign).alias("over_200"),
        (col("calories") * sign).alias("total_calories"),
    )


def start_band_alerts(
    records: DataFrame,
    topics: Topics,
    run: Run,
    target: str = ALERTS_TOPIC,
    threshold: int = CALORIE_THRESHOLD,
    expected_records: int | None = None,
) -> list[StreamingQuery]:
    """Publish an alert for each record that changes its variant's calorie band.

    The records a batch supersedes are prepended to it, and an ordered scan compares consecutive
    rows. This spreads a hot variant across tasks instead of processing it sequentially in one.
    Pass ``expected_records`` to size the state and speed up a large backlog.
    """

    def publish_alerts(batch: DataFrame, tag: str) -> None:
        with cached(batch):
            aggregates = {"previous": before(F.max, struct("rec_offset", "calories"))}
            with_previous = with_running_aggregates(
                batch, VARIANT_FIELDS, ["rec_offset"], aggregates
            )
            alerts = _band_changes(
                with_previous.filter(isnotnull("rec_time")), threshold
            )
            topics.forward(alerts.withColumn("topic", lit(target)), tag)

    drinks = filter_valid_records(records, *VARIANT_FIELDS, "calories").select(
        *LAST_RECORD_TYPES, "rec_time"
    )
    num_buckets = get_or_init_bucket_count(topics.spark, run, expected_records)
    superseded = (
        last_record_changes(drinks, num_buckets).filter(col("sign") < 0).drop("sign")
    )
    return run.catch_up(
        run.each_batch(
            "alerts", union_all([drinks, superseded]), publish_alerts, "update"
        )
    )


def _band_changes(records: DataFrame, threshold: int) -> DataFrame:
    old_calories = col("previous.calories")
    changes = records.filter(
        is_high(threshold) != (old_calories >= threshold)
    ).withColumns(
        {
            "old_calories": old_calories,
            "new_calories": col("calories"),
            "new_band": calorie_band(threshold),
            "rec_key": col("product_name"),
        }
    )
    return changes.select(
        "rec_offset", "rec_key", encode(_ALERT_TYPES).alias("payload"), "rec_time"
    )


def stream_upsert_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both stored topics and return the latest drink and nutrition values per key."""
    table = current_products_table(spark, work_folder(spark, "current-products"))
    start_current_products(
        StoredTopics(spark, data_dir), table, new_run(spark, "current-products")
    )
    return table.read().drop("revision")


def stream_current_milk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored product topic and return the final totals over current variants."""
    topics = new_topics(spark, "current-totals")
    records = stream_table(spark, data_dir, PRODUCT_RECORDS)
    record_count = read_table(spark, data_dir, PRODUCT_RECORDS).count()
    start_current_totals(
        records, topics, new_run(spark, "current-totals"), expected_records=record_count
    )
    latest = latest_per_key(topics.read(MILK_TOTALS_TOPIC), ["rec_key"], ["rec_offset"])
    return unpack_payload(latest, _TOTAL_TYPES).select(
        col("rec_key").alias("category"), *_TOTAL_TYPES
    )


def stream_calorie_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored drinks and return each variant's low/high calorie band transitions."""
    topics = new_topics(spark, "alerts")
    record_count = read_table(spark, data_dir, DRINKS).count()
    start_job = partial(start_band_alerts, topics=topics, expected_records=record_count)
    replay_table(spark, data_dir, DRINKS, start_job)
    return unpack_payload(topics.read(ALERTS_TOPIC), _ALERT_TYPES).select(
        "rec_offset", *_ALERT_TYPES
    )
