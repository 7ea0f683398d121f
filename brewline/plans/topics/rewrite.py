"""Batch jobs that rewrite a stored topic by routing, splitting, rekeying or compacting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, coalesce, col, count, isnull, lit, when

from brewline.conventions import (
    BAND_TOPICS,
    JOINED_TOPIC,
    MILK_CATEGORIES,
    MILK_TOPICS,
    PRODUCTS_TOPIC,
)
from brewline.functions.drinks import milk_category
from brewline.functions.payloads import join_id_millis
from brewline.operators.decode import with_fields, with_required_fields
from brewline.operators.keyed import latest_per_key, union_tagged
from brewline.operators.routing import address, route_by_milk, split_by_calories
from brewline.sources.dataset import (
    DRINKS,
    PRODUCT_RECORDS,
    RESULT_RECORDS,
    read_for_parsing,
)
from brewline.sources.tables import write_new_table
from brewline.sources.topics import Topics, new_topics

OLD_KEY_HEADER = {"old_key": "string"}


def branch_by_milk(
    records: DataFrame, topics: Topics, source: str = PRODUCTS_TOPIC
) -> None:
    """Route every drink to the topic named after its milk category, regardless of calories.

    There is no default branch: records without a parseable ``milk`` field go to the dead-letter
    topic of ``source``.
    """
    topics.forward(
        address(with_required_fields(records, "milk"), milk_category(), source)
    )


def rekey_topic(records: DataFrame, topics: Topics, target: str) -> None:
    """Rekey records by the product name in their payload and write them to ``target``.

    The original key is stored in the ``old_key`` header. Records without a product name keep their
    key and go to the dead-letter topic of ``target``.
    """
    rekeyed = with_required_fields(records, "product_name").withColumns(
        {"old_key": col("rec_key"), "rec_key": coalesce("product_name", "rec_key")}
    )
    topics.forward(address(rekeyed, lit(target), target, *OLD_KEY_HEADER))


def compact_changelog(updates: DataFrame) -> DataFrame:
    """Compact the joined topic to the latest record per product, by the ``join_id`` timestamp.

    Ties are broken by the highest offset. A record without a valid timestamp never replaces
    another, so if a product has only such records, the one with the lowest offset is kept.
    """
    parsed = with_fields(updates, "product_name", "join_id").dropna(
        subset="product_name"
    )
    timestamped = parsed.select(
        "product_name",
        "rec_offset",
        join_id_millis(col("join_id")).alias("join_ms"),
        "payload",
    )
    tiebreaker = when(isnull("join_ms"), bitwise_not("rec_offset")).otherwise(
        col("rec_offset")
    )
    return latest_per_key(
        timestamped,
        ["product_name"],
        ["join_ms", tiebreaker],
        count("*").alias("updates"),
    )


def milk_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three milk topics from the stored product topic in one batch."""
    topics = new_topics(spark, "routed")
    topics.forward(route_by_milk(read_for_parsing(spark, data_dir, PRODUCT_RECORDS)))
    return topics.read(*MILK_TOPICS.values())


def calorie_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the high- and low-calorie topics from the stored drinks in one batch."""
    topics = new_topics(spark, "split")
    topics.forward(split_by_calories(read_for_parsing(spark, data_dir, DRINKS)))
    return topics.read(*BAND_TOPICS)


def milk_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drinks in the product topic with their milk category as ``branch``."""
    topics = new_topics(spark, "branches")
    branch_by_milk(read_for_parsing(spark, data_dir, PRODUCT_RECORDS), topics)
    return topics.read(*MILK_CATEGORIES).withColumnRenamed("topic", "branch")


def rekey_by_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey both drink topics by product name and report how each key changed."""
    topics = new_topics(spark, "rekeyed")
    rekeyed_by_table = {}
    for table_name in (PRODUCT_RECORDS, DRINKS):
        target = f"{table_name}.by-name"
        rekey_topic(read_for_parsing(spark, data_dir, table_name), topics, target)
        rekeyed_by_table[table_name] = topics.read(target, headers=OLD_KEY_HEADER)
    key_change = (
        when(isnull("old_key"), "added")
        .when(col("old_key") == col("rec_key"), "same")
        .otherwise("replaced")
        .alias("key_change")
    )
    return union_tagged(rekeyed_by_table, "source_table").select(
        "source_table",
        "rec_offset",
        "rec_key",
        "old_key",
        key_change,
        "payload",
        "rec_time",
    )


def compact_joined_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of the joined topic with one record per product."""
    results = read_for_parsing(spark, data_dir, RESULT_RECORDS)
    snapshot = compact_changelog(results.filter(col("topic") == JOINED_TOPIC))
    return write_new_table(snapshot, "joined-snapshot").read()
