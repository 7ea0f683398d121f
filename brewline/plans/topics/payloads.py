"""Payload inspection for stored topics: typed decoding, schema drift and dead letters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    json_object_keys,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from brewline.functions.checks import ERROR_FIELD_TYPES
from brewline.functions.payloads import json_type
from brewline.operators.decode import with_fields, with_members, with_required_fields
from brewline.operators.keyed import join_lookup, union_tagged
from brewline.operators.routing import JOINER_FIELDS, ROUTER_FIELDS
from brewline.schemas import PRODUCT_FIELDS
from brewline.session import materialize
from brewline.sources.dataset import (
    DRINKS,
    INPUT_RECORDS,
    NUTRITION,
    PRODUCT_RECORDS,
    read_for_parsing,
)
from brewline.sources.tables import write_new_table

REQUIRED_FIELDS = {PRODUCT_RECORDS: ROUTER_FIELDS, DRINKS: JOINER_FIELDS, NUTRITION: ()}


def decode_products(records: DataFrame) -> DataFrame:
    """Decode each record into its ``status``, 15 product fields, unknown field names and payload.

    Fields are parsed independently, so an invalid field doesn't affect the others.
    """
    is_object = col("is_object")
    status = (
        when(is_object, "object").when(isnull("payload"), "deleted").otherwise("broken")
    )
    unknown_fields = array_except(
        json_object_keys("payload"), lit(list(PRODUCT_FIELDS))
    )
    return with_fields(records, *PRODUCT_FIELDS).select(
        "rec_offset",
        "rec_key",
        status.alias("status"),
        *PRODUCT_FIELDS,
        when(is_object, array_join(sort_array(unknown_fields), ",")).alias(
            "unknown_fields"
        ),
        "payload",
    )


def count_fields(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count objects by source, field name and JSON type, with first-seen and last-seen times."""
    objects = with_members(union_tagged(sources, "source_table")).filter("is_object")
    member = posexplode_outer("members").alias("place", "field_name", "value")

    # Also count each object once, at its first member or as a row of nulls if it is empty. This
    # avoids parsing every payload again to get the denominator for ``share``.
    counts = materialize(
        objects.select("source_table", "rec_time", member)
        .groupBy(
            "source_table", "field_name", json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("records"),
            count_if(coalesce("place", lit(0)) == 0).alias("objects"),
            F.min("rec_time").alias("first_time"),
            F.max("rec_time").alias("last_time"),
        )
    )
    totals = counts.groupBy("source_table").agg(F.sum("objects").alias("all_objects"))
    return join_lookup(
        counts.dropna(subset="field_name"), totals, ["source_table"]
    ).select(
        "source_table",
        "field_name",
        "json_type",
        "records",
        (col("records") / col("all_objects")).alias("share"),
        "first_time",
        "last_time",
    )


def dead_letters(records: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return records that aren't JSON objects with valid ``required`` fields, plus their errors."""
    invalid = with_required_fields(records, *required).dropna(subset="reason")
    return invalid.select(*records.columns, *ERROR_FIELD_TYPES)


def decode_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the product topic into a typed table, regardless of each payload's schema."""
    decoded = decode_products(read_for_parsing(spark, data_dir, PRODUCT_RECORDS))
    return write_new_table(decoded, "decoded-products").read().drop("payload")


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in each input topic, and when they first appeared."""
    return count_fields(
        {name: read_for_parsing(spark, data_dir, name) for name in INPUT_RECORDS}
    )


def payload_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the input records that the streaming jobs can't parse, for repair and replay."""
    invalid_by_source = {
        name: dead_letters(read_for_parsing(spark, data_dir, name), required)
        for name, required in REQUIRED_FIELDS.items()
    }
    stored = write_new_table(
        union_tagged(invalid_by_source, "source_table"), "dead-letters"
    ).read()
    return stored.select(
        "source_table", "rec_offset", "rec_key", "payload", *ERROR_FIELD_TYPES
    )
