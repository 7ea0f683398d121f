"""Topic repair jobs: fix malformed payloads and backfill unpublished changes from the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    max_by,
    regexp_extract,
    replace,
    struct,
    to_json,
    when,
)

from brewline.conventions import PRODUCTS_TOPIC, dead_letter_topic
from brewline.functions.checks import ERROR_FIELD_TYPES
from brewline.operators.decode import (
    filter_valid_records,
    with_fields,
    with_required_fields,
)
from brewline.operators.keyed import union_all
from brewline.operators.routing import address
from brewline.plans.ingest.publish import as_drinks, publish_products
from brewline.plans.topics.payloads import REQUIRED_FIELDS
from brewline.schemas import DRINK_FIELDS, NUTRIENT_FIELDS, VARIANT_FIELDS
from brewline.session import materialize
from brewline.sources.dataset import (
    INPUT_RECORDS,
    NUTRITION,
    PRODUCT_RECORDS,
    PRODUCTS,
    TOPIC_BY_TABLE,
    read_for_parsing,
    read_table,
)
from brewline.sources.topics import new_topics

_NAME_MEMBER = '"product_name":'


def repair_payloads(records: DataFrame) -> DataFrame:
    """Repair malformed payloads and return the records that now parse as JSON objects.

    The ``repair`` column names the fix. ``escaped`` JSON-escapes a raw product name, using the
    record key. ``unwrapped`` extracts the object from a single-element array. ``closed`` ends a
    truncated payload after its last complete member, so a partial number is never read as a value.
    """
    key, payload = col("rec_key"), col("payload")
    raw_name = concat(lit(f'{_NAME_MEMBER}"'), key, lit('"'))
    escaped_name = concat(lit(_NAME_MEMBER), to_json(key.cast("variant")))
    complete_members = regexp_extract(payload, r'(?s)\A(.*),\s*(?:"|\z)', 1)
    repairs = {
        "escaped": replace(payload, raw_name, escaped_name),
        "unwrapped": regexp_extract(payload, r"(?s)\A\[(.*)\]\z", 1),
        "closed": when(~payload.contains("}"), concat(complete_members, lit("}"))),
    }
    candidates = map_from_arrays(lit(list(repairs)), array(*repairs.values()))
    malformed = with_fields(records).filter("NOT is_object")
    other_cols = [name for name in records.columns if name != "payload"]
    return filter_valid_records(
        malformed.select(*other_cols, explode(candidates).alias("repair", "payload"))
    )


def route_repaired_records(
    repaired: DataFrame, topic: str, required: Sequence[str], whole: Sequence[str]
) -> DataFrame:
    """Route valid repaired records to ``topic`` and the rest to its dead-letter topic.

    Every record needs the fields ``required`` by the topic's job. Truncated records also need the
    full field list in ``whole``, or they would pass as valid and could supersede a complete record.
    """
    is_truncated = col("repair") == "closed"
    validated = [
        with_required_fields(
            repaired.filter(is_truncated), *dict.fromkeys([*required, *whole])
        ),
        with_required_fields(repaired.filter(~is_truncated), *required),
    ]
    return union_all(address(df, lit(topic), topic, "repair") for df in validated)


def find_unpublished_drinks(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return each variant's latest table row, unless it matches its latest record in the topic.

    Publishing only these changes brings the topic up to date without double-counting every drink.
    """
    drink = struct(*DRINK_FIELDS)
    published = filter_valid_records(records, *DRINK_FIELDS).select(
        *DRINK_FIELDS, "rec_offset"
    )
    variants = union_all([as_drinks(products, "id"), published]).groupBy(
        *VARIANT_FIELDS
    )
    latest = variants.agg(
        F.max("id").alias("id"),
        max_by(drink, "id").alias("listed"),
        max_by(drink, "rec_offset").alias("sent"),
    )
    table_row = col("listed")
    is_complete = isnotnull("product_name") & isnotnull("size") & table_row.isNotNull()
    return latest.filter(is_complete & ~table_row.eqNullSafe(col("sent"))).select(
        "id", "listed.*"
    )


def repair_broken_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish repaired input records to new topics, dead-lettering any that fail validation."""
    topics = new_topics(spark, "repaired")
    routed = []
    for name in INPUT_RECORDS:
        repaired = materialize(repair_payloads(read_for_parsing(spark, data_dir, name)))
        all_fields = NUTRIENT_FIELDS if name == NUTRITION else DRINK_FIELDS
        routed.append(
            route_repaired_records(
                repaired, TOPIC_BY_TABLE[name], REQUIRED_FIELDS[name], all_fields
            )
        )
    topics.forward(union_all(routed))
    topic_names = [
        *TOPIC_BY_TABLE.values(),
        *map(dead_letter_topic, TOPIC_BY_TABLE.values()),
    ]
    return topics.read(*topic_names, headers={"repair": "string"} | ERROR_FIELD_TYPES)


def publish_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the records that sync the product topic with the product table."""
    changes = find_unpublished_drinks(
        read_table(spark, data_dir, PRODUCTS),
        read_for_parsing(spark, data_dir, PRODUCT_RECORDS),
    )
    topics = new_topics(spark, "changes")
    publish_products(changes, topics)
    return topics.read(PRODUCTS_TOPIC).select("topic", "rec_key", "payload")
