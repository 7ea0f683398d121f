"""Diff a delivery against the product table, and upsert it while preserving existing ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by, struct, when

from brewline.operators.csv_lines import REJECT_SCHEMA, check_lines, valid_lines
from brewline.operators.keyed import latest_per_key, join_lookup, union_all
from brewline.plans.ingest.load import validated, with_new_ids
from brewline.schemas import MEASURE_FIELDS, PRODUCT_SCHEMA, VARIANT_FIELDS
from brewline.session import materialize
from brewline.sources.dataset import CSV_LINES, PRODUCTS, read_for_parsing, read_table
from brewline.sources.tables import Table, new_table, write_new_table

MERGED_SCHEMA = f"{PRODUCT_SCHEMA}, outcome string"


def merge_delivery(lines: DataFrame, table: Table, quarantine: Table) -> DataFrame:
    """Upsert a delivery into ``table`` and return the table with each row's ``outcome``.

    The last valid line per variant is used. Matching rows take its measures and are marked
    ``updated`` or ``unchanged``, unmatched rows are ``kept``, and new variants are ``inserted`` with
    the next available ids. The table is overwritten atomically at the end.
    """
    merge_keys = list(VARIANT_FIELDS)
    with validated(lines.drop("split"), quarantine) as valid:
        source = materialize(latest_per_key(valid, merge_keys, ["line_id"]))

    target = table.read()
    measures = struct(*MEASURE_FIELDS)
    new_measures = col("new")
    outcome = (
        when(new_measures.isNull(), "kept")
        .when(new_measures == measures, "unchanged")
        .otherwise("updated")
    )
    existing = join_lookup(
        target, source.select(*merge_keys, measures.alias("new")), merge_keys
    ).select(
        "id",
        *merge_keys,
        *(coalesce(new_measures[name], name).alias(name) for name in MEASURE_FIELDS),
        outcome.alias("outcome"),
    )
    new_variants = source.join(
        target.select(*merge_keys).distinct(), merge_keys, "left_anti"
    )
    inserted = with_new_ids(materialize(new_variants), after=target).drop("file_name")
    table.replace(existing.unionByName(inserted.withColumn("outcome", lit("inserted"))))
    return table.with_schema(MERGED_SCHEMA).read()


def diff_delivery(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the variants that reloading ``products`` from ``lines`` would add, remove or change.

    Compares the latest row per variant on each side. The sides are unioned and aggregated together,
    which avoids a join and makes key matching null-safe.
    """
    by_variant = union_all([products, valid_lines(check_lines(lines))]).groupBy(
        *VARIANT_FIELDS
    )
    variants = by_variant.agg(
        max_by(struct("id", *MEASURE_FIELDS), "id").alias("old"),
        max_by(struct("line_id", *MEASURE_FIELDS), "line_id").alias("new"),
    )
    old, new = col("old"), col("new")
    changed_fields = _changed_measures(old, new)
    outcome = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_fields != "", "changed")
    )
    return (
        variants.withColumn("outcome", outcome)
        .dropna(subset="outcome")
        .select(
            *VARIANT_FIELDS,
            "outcome",
            when(col("outcome") == "changed", changed_fields).alias("changed_fields"),
            old["id"].alias("id"),
            new["line_id"].alias("line_id"),
            old["calories"].alias("old_calories"),
            new["calories"].alias("new_calories"),
        )
    )


def _changed_measures(old: Column, new: Column) -> Column:
    changed_names = (
        when(~old[name].eqNullSafe(new[name]), name) for name in MEASURE_FIELDS
    )
    return concat_ws(",", *changed_names)


def upsert_products_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into a stored copy of the product table and return the result."""
    return merge_delivery(
        read_for_parsing(spark, data_dir, CSV_LINES),
        write_new_table(read_table(spark, data_dir, PRODUCTS), "products"),
        new_table(spark, "rejected-lines", REJECT_SCHEMA),
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that loading the delivery would make to the product table."""
    return diff_delivery(
        read_table(spark, data_dir, PRODUCTS),
        read_for_parsing(spark, data_dir, CSV_LINES),
    )
