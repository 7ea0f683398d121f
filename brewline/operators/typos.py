"""Find pairs of names with a Levenshtein distance of 1."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from brewline.session import materialize


def find_one_edit_pairs(names: DataFrame, column: str) -> DataFrame:
    """Return pairs of rows whose distinct ``column`` values differ by one insertion or substitution.

    Each pair is returned as structs ``a`` and ``b``, ordered by ``column``. Every single-character
    deletion of each name is hashed. Two names differ by a substitution if they share a deletion
    hash at the same position, and by an insertion if one's deletion hash equals the other's full
    hash. Candidate generation shuffles only hashes and joins only true pairs, however similar the
    names are.
    """
    name, position = col(column), col("place")
    entries = materialize(
        names.filter(length(name) > 0).withColumn("_id", xxhash64(name))
    )
    deletion_variant = concat(left(name, position - 1), substr(name, position + 1))
    exploded = entries.withColumn("place", explode(sequence(lit(1), length(name))))

    # Spark's size estimate ignores the explode, so hint a sort-merge join to prevent a broadcast.
    deletion_hashes = exploded.select(
        "_id", "place", xxhash64(deletion_variant).alias("rest")
    ).hint("merge")
    substitutions = deletion_hashes.join(
        deletion_hashes.withColumnRenamed("_id", "other"), ["rest", "place"]
    )
    insertions = deletion_hashes.select("_id", col("rest").alias("other"))
    candidates = (
        substitutions.filter(col("_id") < col("other"))
        .select("_id", "other")
        .union(insertions)
    )

    entries_by_id = entries.select(
        "_id", struct(name, *names.drop(column).columns).alias("entry")
    )
    return (
        candidates.join(
            entries_by_id.toDF("other", "other_entry").hint("merge"), "other"
        )
        .join(entries_by_id, "_id")
        .filter(levenshtein(col("entry")[column], col("other_entry")[column], 1) == 1)
        .select(
            least("entry", "other_entry").alias("a"),
            greatest("entry", "other_entry").alias("b"),
        )
        .distinct()
    )
