"""End-to-end ingestion of a delivery: load, publish, route, and reconcile topics with the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from brewline.conventions import (
    CALORIE_THRESHOLD,
    COUNT_TOPIC,
    MILK_TOPICS,
    NO_MILK_CODE,
    PRODUCTS_TOPIC,
    SUM_TOPIC,
)
from brewline.functions.drinks import exceeds_calorie_threshold, milk_topic
from brewline.plans.ingest.load import load_products
from brewline.plans.ingest.publish import publish_products
from brewline.sources.delivery import read_delivery
from brewline.sources.tables import Table
from brewline.sources.topics import FolderTopics, Topics
from brewline.streaming.router import current_totals, start_router
from brewline.streaming.runner import Run


class TopicsInUse(ValueError):
    """Raised when the target topics already contain records from another delivery."""


def run_flow(
    delivery_dir: str,
    delivery_name: str,
    table: Table,
    quarantine: Table,
    topics: FolderTopics,
    checkpoint: str,
    threshold: int = CALORIE_THRESHOLD,
) -> DataFrame:
    """Load the CSV files in ``delivery_dir``, publish them and route them to the five output topics.

    Returns the result of ``verify_topics``. Each stage's write is tagged with ``delivery_name``, so
    rerunning with the same name skips completed stages and publishes no duplicates. Topics holding
    other records are rejected because their totals could never match the table.
    """
    if any(
        commit.tag != delivery_name for commit in topics.table(PRODUCTS_TOPIC).commits()
    ):
        raise TopicsInUse(f"{topics.root} already holds other records. Use new topics.")
    if not table.has(delivery_name):
        load_products(
            read_delivery(table.spark, delivery_dir),
            table,
            quarantine,
            tag=delivery_name,
        )
    if not topics.table(PRODUCTS_TOPIC).has(delivery_name):
        publish_products(table.read(), topics, tag=delivery_name)
    start_router(topics, Run(checkpoint), threshold=threshold)
    return verify_topics(table.read(), topics, threshold)


def verify_topics(
    products: DataFrame, topics: Topics, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Return the expected (``from_table``) and actual (``from_topic``) metric per router topic.

    They match if the table was published to the router's input topic exactly once.
    """
    is_over_threshold = exceeds_calorie_threshold(threshold)
    metrics = {
        name: count_if(is_over_threshold & (milk_topic() == name))
        for name in MILK_TOPICS.values()
    }
    metrics[COUNT_TOPIC] = count_if(is_over_threshold)
    metrics[SUM_TOPIC] = F.sum(when(col("milk") == NO_MILK_CODE, col("calories")))
    expected = products.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).unpivot([], list(metrics), "topic", "from_table")
    routed_counts = topics.read(*MILK_TOPICS.values()).groupBy("topic").count()
    totals = current_totals(topics).select("topic", col("payload").cast("bigint"))
    actual = routed_counts.union(totals).toDF("topic", "from_topic")
    return expected.join(actual, "topic", "left").fillna(0)
