"""The router job: routes high-calorie drinks to three milk topics and keeps two running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from brewline.conventions import (
    CALORIE_THRESHOLD,
    MILK_TOPICS,
    NO_MILK_CODE,
    PRODUCTS_TOPIC,
    TOTAL_TOPICS,
)
from brewline.functions.drinks import exceeds_calorie_threshold
from brewline.operators.decode import with_required_fields
from brewline.operators.keyed import latest_per_key, union_all
from brewline.operators.routing import (
    ROUTER_FIELDS,
    compute_drink_contributions,
    route_decoded,
    sum_contributions,
)
from brewline.session import cached
from brewline.sources.dataset import StoredTopics
from brewline.sources.topics import Topics, TopicSource, new_topics
from brewline.streaming.handover import StagingTable
from brewline.streaming.runner import Run, new_run


def start_router(
    topics: Topics,
    run: Run,
    source: str = PRODUCTS_TOPIC,
    threshold: int = CALORIE_THRESHOLD,
    inputs: TopicSource | None = None,
) -> list[StreamingQuery]:
    """Route the records of ``source`` and publish each total once per batch that contributes to it.

    ``source`` is read from ``inputs`` if given. Records without valid milk and calories fields are
    dead-lettered and excluded from the totals. Each record is parsed once: the routing query stages
    each batch's two partial sums for a second query, which maintains the running totals.
    """
    batch_sums = StagingTable(
        topics.spark, run, "batch-sums", "topic string, amount bigint"
    )

    def route_batch(batch: DataFrame, tag: str) -> None:
        with cached(batch):
            topics.forward(route_decoded(batch, threshold, source), tag)
            deltas = compute_drink_contributions(
                batch.filter(isnull("reason")), threshold
            )
            batch_sums.table.append(
                deltas.groupBy("topic").agg(F.sum("amount").alias("amount")), tag
            )

    def publish_totals(totals: DataFrame, tag: str) -> None:
        topics.publish_to_each(totals, TOTAL_TOPICS, tag)

    incoming = (inputs or topics).stream(source, any_order=True)
    records = with_required_fields(incoming, *ROUTER_FIELDS)
    is_relevant = (
        isnotnull("reason")
        | exceeds_calorie_threshold(threshold)
        | (col("milk") == NO_MILK_CODE)
    )
    routing_query = run.each_batch("routes", records.filter(is_relevant), route_batch)
    totals = sum_contributions(batch_sums.stream())
    return batch_sums.continue_with(
        routing_query, "totals", totals, publish_totals, "update"
    )


def current_totals(topics: Topics) -> DataFrame:
    """Return the latest published record for each total."""
    return latest_per_key(topics.read(*TOTAL_TOPICS), ["topic"], ["rec_offset"])


def route_and_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored product topic and return the routed records and the two final totals."""
    topics = new_topics(spark, "router")
    start_router(topics, new_run(spark, "router"), inputs=StoredTopics(spark, data_dir))
    routed = topics.read(*MILK_TOPICS.values()).select(
        "topic", col("rec_offset").alias("source_offset"), "rec_key", "payload"
    )
    return union_all(
        [routed, current_totals(topics).select("topic", "rec_key", "payload")]
    )
