"""Entity resolution for product names: typos, aliases and renames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewline.operators.decode import filter_valid_records
from brewline.operators.graphs import resolve_chains, connected_components
from brewline.operators.keyed import latest_per_key, join_lookup, union_all
from brewline.operators.typos import find_one_edit_pairs
from brewline.session import materialize
from brewline.sources.dataset import (
    DRINKS,
    JOIN_INPUTS,
    PRODUCTS,
    read_for_parsing,
    read_table,
)


def find_typos(products: DataFrame) -> DataFrame:
    """Return all pairs of product names at edit distance 1, with each name's row count."""
    pairs = find_one_edit_pairs(
        products.groupBy("product_name").count(), "product_name"
    )
    flattened = pairs.select("a.product_name", "b.product_name", "a.count", "b.count")
    return flattened.toDF("name_a", "name_b", "rows_a", "rows_b")


def find_name_mismatches(records: DataFrame) -> DataFrame:
    """Return the records whose key and payload ``product_name`` are both non-empty and differ."""
    key = col("rec_key")
    name = col("product_name")
    return filter_valid_records(records, "product_name").filter(
        (key != "") & (name != "") & (key != name)
    )


def group_aliases(records: DataFrame) -> DataFrame:
    """Group linked keys and payload names into connected components, labeled by minimum name."""
    components = connected_components(
        find_name_mismatches(records).select("rec_key", "product_name")
    )
    with_sizes = join_lookup(components, components.groupBy("least").count(), ["least"])
    return with_sizes.toDF("alias_name", "group_name", "group_size")


def resolve_rename_chains(records: DataFrame) -> DataFrame:
    """Resolve each outdated key to its final name by following the latest rename at each hop."""
    renames = find_name_mismatches(records).select(
        col("rec_key").alias("name"),
        col("product_name").alias("next"),
        "rec_time",
        "rec_offset",
    )
    latest_renames = latest_per_key(renames, ["name"], ["rec_time", "rec_offset"])
    edges = materialize(latest_renames.select("name", "next"))
    return edges.join(resolve_chains(edges), "name").select(
        col("name").alias("old_key"),
        col("next").alias("next_name"),
        col("end").alias("final_name"),
        col("hops").cast("int"),
        col("end").isNull().alias("circular"),
    )


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in the product table that differ by one edit and so would not match in a join."""
    return find_typos(read_table(spark, data_dir, PRODUCTS))


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names that refer to the same product in the drink and nutrition topics."""
    return group_aliases(
        union_all(read_for_parsing(spark, data_dir, name) for name in JOIN_INPUTS)
    )


def resolve_renamed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each outdated drink key to its current name, or flag its rename chain as circular."""
    return resolve_rename_chains(read_for_parsing(spark, data_dir, DRINKS))
