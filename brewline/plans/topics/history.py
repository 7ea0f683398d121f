"""Recipe history for each drink variant, as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from brewline.operators.decode import filter_valid_records
from brewline.operators.ordered import after, before, with_running_aggregates
from brewline.schemas import DRINK_FIELDS, VARIANT_FIELDS
from brewline.session import materialize
from brewline.sources.dataset import DRINKS, read_for_parsing
from brewline.sources.tables import write_new_table

_RECIPE_FIELDS = ("serv_size_m_l", "calories")
_ORDER = ("sent", "rec_offset")


def track_versions(records: DataFrame) -> DataFrame:
    """Return one row per version of each variant, numbered in event-time order.

    A new version starts whenever serving size or calories change. It is valid from its first
    record until the next version starts; the current version has a null ``valid_to``.
    """
    drinks = filter_valid_records(records, *DRINK_FIELDS).select(
        *VARIANT_FIELDS,
        unix_millis("rec_time").alias("sent"),
        "rec_offset",
        struct(*_RECIPE_FIELDS).alias("recipe"),
    )
    record_aggs = {
        "previous": before(F.max, struct(*_ORDER, "recipe")),
        "later_records": after(F.sum, lit(1)),
    }
    changes = (
        with_running_aggregates(
            materialize(drinks), VARIANT_FIELDS, _ORDER, record_aggs
        )
        .filter(~col("recipe").eqNullSafe(col("previous.recipe")))
        .withColumn("remaining", coalesce("later_records", lit(0)) + 1)
        .drop("previous", "later_records")
    )
    version_aggs = {
        "earlier_versions": before(F.sum, lit(1)),
        "next": after(F.min, struct(*_ORDER, "remaining")),
    }
    return with_running_aggregates(
        materialize(changes), VARIANT_FIELDS, _ORDER, version_aggs
    ).select(
        *VARIANT_FIELDS,
        (coalesce("earlier_versions", lit(0)) + 1).alias("version_no"),
        "recipe.*",
        timestamp_millis("sent").alias("valid_from"),
        timestamp_millis("next.sent").alias("valid_to"),
        (col("remaining") - coalesce("next.remaining", lit(0))).alias("records"),
    )


def drink_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every variant in the drink topic."""
    return write_new_table(
        track_versions(read_for_parsing(spark, data_dir, DRINKS)), "drink-versions"
    ).read()
