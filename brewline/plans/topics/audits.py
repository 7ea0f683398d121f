"""Audits that reconcile topics with the product table and the routing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from brewline.conventions import BAND_TOPICS, CALORIE_THRESHOLD, MILK_TOPICS
from brewline.functions.drinks import band_topic, exceeds_calorie_threshold, milk_topic
from brewline.operators.decode import with_fields
from brewline.operators.keyed import join_lookup, top_n_per_key, union_tagged
from brewline.operators.routing import ROUTER_FIELDS, route_by_milk
from brewline.plans.catalog.reports import count_by_milk
from brewline.plans.ingest.publish import as_drinks
from brewline.schemas import DRINK_FIELDS
from brewline.sources.dataset import (
    PRODUCT_RECORDS,
    PRODUCTS,
    RESULT_RECORDS,
    read_for_parsing,
    read_table,
)
from brewline.sources.tables import write_new_table
from brewline.sources.topics import Topics, new_topics


def reconcile_counts(
    products: DataFrame, topics: Topics, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Compare each milk category's count of products over ``threshold`` with its topic's count.

    Counts can differ even if every record was delivered correctly: a null milk code is "other" in
    the table but is published as 0.
    """
    expected = count_by_milk(products, threshold).withColumnRenamed(
        "products", "expected"
    )
    routed = {category: topics.read(topic) for category, topic in MILK_TOPICS.items()}
    actual = (
        union_tagged(routed, "category")
        .groupBy("category")
        .agg(count("*").alias("actual"))
    )
    difference = col("actual") - col("expected")
    joined = expected.join(actual, "category", "full").fillna(0)
    return joined.withColumns({"difference": difference, "agrees": difference == 0})


def compare_rows(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return the drinks whose row counts differ between the table and its topic."""
    published = (
        with_fields(records, *DRINK_FIELDS).filter("is_object").select(*DRINK_FIELDS)
    )
    combined = union_tagged({"table": as_drinks(products), "topic": published}, "side")
    counts = combined.groupBy(*DRINK_FIELDS).agg(
        count_if(col("side") == "table").alias("table_rows"),
        count_if(col("side") == "topic").alias("topic_records"),
    )
    table_count = col("table_rows")
    topic_count = col("topic_records")
    finding = (
        when(topic_count == 0, "missing")
        .when(table_count == 0, "unexpected")
        .when(topic_count < table_count, "too_few")
        .otherwise("too_many")
    )
    return counts.filter(table_count != topic_count).withColumn("finding", finding)


def find_misrouted(records: DataFrame, threshold: int = CALORIE_THRESHOLD) -> DataFrame:
    """Return misrouted records from the milk and calorie topics, with their expected topic.

    ``belongs_in`` is a topic name, "none" for a drink with too few calories for any milk topic, or
    "unreadable".
    """
    topic = col("topic")
    expected_topic = (
        when(isnull("calories"), "unreadable")
        .when(topic.isin(*BAND_TOPICS), band_topic(threshold))
        .when(isnull("milk"), "unreadable")
        .when(exceeds_calorie_threshold(threshold), milk_topic())
        .otherwise("none")
    )
    routed = records.filter(topic.isin(*MILK_TOPICS.values(), *BAND_TOPICS))
    return (
        with_fields(routed, *ROUTER_FIELDS)
        .select(
            "topic",
            "rec_offset",
            "rec_key",
            *ROUTER_FIELDS,
            expected_topic.alias("belongs_in")
        )
        .filter(col("belongs_in") != topic)
    )


def draw_sample(records: DataFrame, sample_size: int = 200, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` records per topic and add each record's sampling ``weight``.

    Selecting the lowest offset hashes makes the sample uniform and deterministic. Topic record
    counts are only used to compute the weights.
    """
    sample_hash = xxhash64(lit(seed), "topic", "rec_offset")
    sampled = top_n_per_key(
        records, ["topic"], [sample_hash, "rec_offset"], sample_size
    )
    weight = col("count") / least("count", lit(sample_size))
    return join_lookup(sampled, records.groupBy("topic").count(), ["topic"]).select(
        "topic", "rec_offset", "rec_key", "payload", weight.alias("weight")
    )


def reconcile_routed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the product topic and reconcile the output with the table's milk category counts."""
    topics = new_topics(spark, "routed")
    topics.forward(route_by_milk(read_for_parsing(spark, data_dir, PRODUCT_RECORDS)))
    report = reconcile_counts(read_table(spark, data_dir, PRODUCTS), topics)
    return write_new_table(report, "reconciliation").read()


def table_topic_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product table with its topic to find missing, duplicate or stale drinks."""
    return compare_rows(
        read_table(spark, data_dir, PRODUCTS),
        read_for_parsing(spark, data_dir, PRODUCT_RECORDS),
    )


def audit_routed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored result records that were routed to the wrong topic."""
    return find_misrouted(read_for_parsing(spark, data_dir, RESULT_RECORDS))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of 200 records per result topic for manual review."""
    return draw_sample(read_table(spark, data_dir, RESULT_RECORDS))
