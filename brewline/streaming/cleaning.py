"""Streaming jobs that deduplicate the drink stream or enrich it with nutrition data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, sha2, unhex, unix_micros
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.payloads import encode
from brewline.operators.decode import unpack_payload, with_fields
from brewline.operators.keyed import latest_per_key, join_lookup, union_all
from brewline.schemas import RECORD_FIELDS, VARIANT_FIELDS
from brewline.session import cached, materialize
from brewline.sources.dataset import DRINKS, PRODUCTS, read_table, stream_table
from brewline.sources.topics import Topics, new_topics
from brewline.streaming.replay import replay_table
from brewline.streaming.runner import Run, new_run

CLEAN_TOPIC = "drinks-info.clean"
ENRICHED_TOPIC = "drinks-info.enriched"

_ENRICHED_TYPES = {
    "product_name": "string",
    "size": "string",
    "milk": "int",
    "whip": "int",
    "calories": "int",
    "listed": "boolean",
    "product_id": "bigint",
    "listed_calories": "int",
    "total_fat_g": "double",
    "sugar_g": "double",
    "caffeine_mg": "int",
}


def start_dropping_resends(
    records: DataFrame, topics: Topics, run: Run, target: str = CLEAN_TOPIC
) -> list[StreamingQuery]:
    """Deduplicate records by key, payload and timestamp, forwarding only the first occurrence.

    Duplicates can arrive arbitrarily late, so the state never expires. It holds only a digest and
    the first offset of each distinct record. Each micro-batch contains both its records and their
    first offsets, which are semi-joined to keep the first occurrences.
    """
    dedup_key = encode(["rec_key", "payload", unix_micros("rec_time").alias("sent")])
    by_digest = records.groupBy(unhex(sha2(dedup_key, 256)).alias("digest"))
    first_offsets = by_digest.agg(F.min("rec_offset").alias("first_offset")).drop(
        "digest"
    )

    def forward_deduplicated(batch: DataFrame, tag: str) -> None:
        with cached(batch):
            offsets = batch.select(col("first_offset").alias("rec_offset")).dropna()
            deduped = batch.join(offsets, "rec_offset", "left_semi").withColumn(
                "topic", lit(target)
            )
            topics.forward(deduped.select(*RECORD_FIELDS), tag)

    combined = union_all([records, first_offsets])
    return run.catch_up(
        run.each_batch("sends", combined, forward_deduplicated, "update")
    )


def start_enrichment(
    records: DataFrame,
    products: DataFrame,
    topics: Topics,
    run: Run,
    target: str = ENRICHED_TOPIC,
) -> list[StreamingQuery]:
    """Forward each drink, enriched with its variant's nutrition data from ``products``, if any.

    Products are read once at job start. If a variant has multiple rows, the latest is used.
    """
    listings = products.dropna(subset=list(VARIANT_FIELDS)).select(
        *VARIANT_FIELDS,
        col("id").alias("product_id"),
        col("calories").alias("listed_calories"),
        "total_fat_g",
        "sugar_g",
        "caffeine_mg",
    )
    product_lookup = materialize(
        latest_per_key(listings, VARIANT_FIELDS, ["product_id"])
    )

    def enrich_batch(drinks: DataFrame, tag: str) -> None:
        joined = join_lookup(drinks, product_lookup, VARIANT_FIELDS)
        enriched = joined.withColumn("listed", isnotnull("product_id")).withColumns(
            {"topic": lit(target), "payload": encode(_ENRICHED_TYPES)}
        )
        topics.forward(enriched.select(*RECORD_FIELDS), tag)

    parsed = (
        with_fields(records, *VARIANT_FIELDS, "calories")
        .filter("is_object")
        .drop("payload")
    )
    return run.catch_up(run.each_batch("enrichment", parsed, enrich_batch))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored drink topic without the duplicates caused by at-least-once delivery."""
    topics = new_topics(spark, "clean")
    replay_table(
        spark, data_dir, DRINKS, partial(start_dropping_resends, topics=topics)
    )
    return topics.read(CLEAN_TOPIC).drop("topic")


def stream_enrich_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored drinks with product nutrition data, flagging unmatched ones as not listed."""
    topics = new_topics(spark, "enriched")
    products = read_table(spark, data_dir, PRODUCTS)
    start_enrichment(
        stream_table(spark, data_dir, DRINKS),
        products,
        topics,
        new_run(spark, "enrich"),
    )
    enriched = unpack_payload(topics.read(ENRICHED_TOPIC), _ENRICHED_TYPES)
    return enriched.select("rec_offset", *_ENRICHED_TYPES).drop("size", "milk", "whip")
