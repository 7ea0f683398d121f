"""Shuffle a corpus into shards with a two-pass external shuffle, using only DataFrame functions.

The first pass partitions the rows by a seeded hash into buckets that each fit in memory. The second
loads one bucket per task, permutes it with Fisher-Yates and writes it. The concatenated buckets
form a uniform permutation of the corpus, which is split into shards with balanced row counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    shuffle,
    struct,
    to_json,
    when,
)

from brewline.llm.draws import assign_shuffle_keys
from brewline.operators.ordered import before, with_running_aggregates

_ROW_OVERHEAD_BYTES = 128


def write_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new directory and read it back.

    The output is partitioned by shard. Reading a shard's files in part-number order yields its rows
    in slot order.
    """
    sharded = shuffle_into_shards(documents, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def shuffle_into_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Shuffle ``documents``, adding a zero-based ``shard`` and a consecutive ``slot`` within it.

    Shard row counts differ by at most one. The result depends on the rows, ``seed`` and
    ``bucket_bytes``, but not on input partitioning or task retries. Duplicate texts and duplicate
    rows are distributed like any other rows, however many there are. Existing ``shard`` or ``slot``
    columns are replaced. Nulls and texts of any length pass through unchanged, and empty input
    produces no rows.

    Each task needs about eight times ``bucket_bytes`` of memory; set it as high as memory allows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = assign_shuffle_keys(documents, seed)
    total_rows, text_bytes = keyed.totals()
    num_buckets = (text_bytes + total_rows * _ROW_OVERHEAD_BYTES) // bucket_bytes + 1
    bucket = pmod("key", lit(num_buckets)).cast("int").alias("bucket")

    # Each bucket gets one extra row with its offset: the row count of all preceding buckets.
    bucket_offsets = with_running_aggregates(
        keyed.sizes.groupBy(bucket).count(),
        keys=[],
        order=["bucket"],
        folds={"start": before(F.sum, col("count"))},
        outline=documents.sparkSession.range(num_buckets).toDF("key").select(bucket),
    )
    partitioned = (
        keyed.rows.select(bucket, struct("key", "row").alias("entry"))
        .unionByName(bucket_offsets.select("bucket", "start"), allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
    )
    sorted_buckets = partitioned.groupBy("bucket").agg(
        coalesce(F.max("start"), lit(0)).alias("start"),
        array_sort(collect_list("entry"), _compare_entries).alias("entries"),
    )

    # Spark's shuffle() is Fisher-Yates, seeded with seed plus the partition index. Each partition
    # is exactly one bucket and its entries are sorted, so task retries produce the same order.
    permuted = sorted_buckets.select("start", shuffle("entries", seed).alias("entries"))
    global_position = col("start") + col("place")
    shard = _divide(global_position * num_shards, max(total_rows, 1))
    slot = global_position - _divide(shard * total_rows + num_shards - 1, num_shards)
    output_row = (
        col("entry.row").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return (
        permuted.select("start", posexplode("entries").alias("place", "entry"))
        .select(output_row.alias("placed"))
        .select("placed.*")
    )


def _compare_entries(left: Column, right: Column) -> Column:
    """Compare entries by key, breaking rare ties by their JSON, which works for any column type."""
    left_json = to_json(left)
    right_json = to_json(right)
    by_key = when(left["key"] < right["key"], -1).when(left["key"] > right["key"], 1)
    return (
        by_key.when(left_json < right_json, -1)
        .when(left_json > right_json, 1)
        .otherwise(0)
    )


def _divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
