"""Seeded pseudorandom row keys that operators use to shuffle a corpus uniformly."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from brewline.llm.corpus import null_to_empty
from brewline.operators.ordered import before, with_running_aggregates
from brewline.session import materialize


class ShuffleKeys(NamedTuple):
    """Keyed rows (``key``, ``row``) and a materialized table of text sizes (``key``, ``size``)."""

    rows: DataFrame
    sizes: DataFrame

    def totals(self) -> tuple[int, int]:
        """Return the row count and the total text size in bytes."""
        return tuple(self.sizes.agg(count("*"), zeroifnull(F.sum("size"))).first())


def assign_shuffle_keys(documents: DataFrame, seed: int) -> ShuffleKeys:
    """Hash each row's id and text to a unique key that is stable across partitionings and retries.

    Rows with colliding hashes are numbered, in slices for large groups, and rehashed with that
    number as a salt. Physical row order only breaks ties between fully identical rows.
    """
    key = xxhash64(lit(seed), "doc_id", "text").alias("key")
    rows = documents.select(key, struct("*").alias("row"))
    size = octet_length(null_to_empty("row.text")).cast("bigint").alias("size")
    sizes = materialize(rows.select("key", size))
    duplicate_keys = materialize(
        sizes.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    if duplicate_keys.isEmpty():
        return ShuffleKeys(rows, sizes)

    tiebreakers = {
        "content": xxhash64(to_json("row")),
        "place": monotonically_increasing_id(),
    }
    collisions = materialize(
        rows.join(duplicate_keys, "key", "left_semi").withColumns(tiebreakers)
    )
    numbered = with_running_aggregates(
        collisions, ["key"], list(tiebreakers), {"earlier": before(F.sum, lit(1))}
    )
    salted_rows = materialize(
        numbered.select(xxhash64("key", "earlier").alias("key"), "row")
    )
    return ShuffleKeys(
        rows.join(duplicate_keys, "key", "left_anti").union(salted_rows),
        sizes.join(duplicate_keys, "key", "left_anti").union(
            salted_rows.select("key", size)
        ),
    )
