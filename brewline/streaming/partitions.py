"""Migration of single-partition topics, and their consumer offsets, to multiple partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.hashing import murmur2_partition
from brewline.operators.keyed import join_lookup, union_all
from brewline.operators.ordered import before, with_running_aggregates
from brewline.schemas import RECORD_FIELDS, RECORD_SCHEMA
from brewline.session import cached
from brewline.sources.dataset import ALL_RECORDS, POSITIONS, read_table, read_tables
from brewline.sources.positions import (
    MAX_PARTITIONS,
    SAVED_POSITION_SCHEMA,
    encode_offset,
    partition_and_offset,
    compute_next_offsets,
    get_committed_positions,
    save_positions,
)
from brewline.sources.tables import Table, new_table
from brewline.sources.topics import FolderTopics, TopicSource, new_topics
from brewline.streaming.runner import Run, new_run

DELIVERED_SCHEMA = f"consumer string, {RECORD_SCHEMA}"

_PARTITION = ["topic", "partition_no"]


def move_to_partitions(
    records: DataFrame,
    positions: DataFrame,
    target: FolderTopics,
    offsets_table: Table,
    partitions: int,
) -> None:
    """Copy whole topics to the partitioned ``target`` and migrate their consumers' ``positions``.

    Keyed records are hash-partitioned the same way producers do it, and null-key records are
    assigned round-robin. Each partition preserves arrival order, and the ``source_offset`` header
    holds the original offset. Rerunning after an interruption neither duplicates records nor
    rewinds consumers.
    """
    if not target.partitioned or not 1 <= partitions <= MAX_PARTITIONS:
        raise ValueError(
            f"Expected partitioned topics with 1 to {MAX_PARTITIONS} partitions."
        )
    keyless = _with_preceding_count(records.filter(isnull("rec_key")), ["topic"])
    round_robin = keyless.withColumn(
        "partition_no", (col("earlier") % partitions).cast("int")
    )
    keyed = records.dropna(subset="rec_key").withColumn(
        "partition_no", murmur2_partition(col("rec_key"), partitions)
    )
    with cached(keyed.unionByName(round_robin.drop("earlier"))) as partitioned:
        offset_columns = {
            "source_offset": col("rec_offset"),
            "rec_offset": encode_offset(col("partition_no"), col("earlier")),
        }
        migrated = _with_preceding_count(partitioned, _PARTITION).withColumns(
            offset_columns
        )
        target.forward(migrated.select(*RECORD_FIELDS, "source_offset"), tag="move")

    positions = positions.select("consumer", "topic", "next_offset")
    written = target.read(*target.names(), headers={"source_offset": "bigint"})
    is_consumed = col("source_offset") < col("next_offset")
    next_offsets = compute_next_offsets(
        join_lookup(written, positions, ["topic"]).filter(is_consumed), True, "consumer"
    )
    partition_ids = explode(sequence(lit(0), lit(partitions - 1))).alias("partition_no")
    zero_offsets = positions.select(
        "consumer", "topic", partition_ids, lit(0).alias("next_offset")
    )
    save_positions(offsets_table, union_all([next_offsets, zero_offsets]))


def start_deliveries(
    topics: TopicSource,
    names: Sequence[str],
    offsets_table: Table,
    deliveries_table: Table,
    run: Run,
) -> list[StreamingQuery]:
    """Append each consumer's unread records to ``deliveries_table`` and commit its new offsets.

    The topics are read once for all consumers in ``offsets_table``. Each partition resumes from
    its own offset.
    """
    partition, offset = partition_and_offset(topics.partitioned)

    def deliver_batch(batch: DataFrame, tag: str) -> None:
        partitioned = batch.withColumn("partition_no", partition)
        with_offsets = join_lookup(
            partitioned, offsets_table.read(before=tag), _PARTITION
        )
        unread = with_offsets.filter(offset >= col("next_offset"))
        with cached(unread.select("consumer", *RECORD_FIELDS)) as records:
            deliveries_table.append(records, tag)
            save_positions(
                offsets_table,
                compute_next_offsets(records, topics.partitioned, "consumer"),
                tag,
            )

    return run.catch_up(
        run.each_batch("deliveries", topics.stream(*names), deliver_batch)
    )


def _with_preceding_count(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    counted = with_running_aggregates(
        records, keys, ["rec_offset"], {"earlier": before(F.sum, lit(1))}
    )
    return counted.fillna({"earlier": 0})


def move_topics_to_partitions(
    spark: SparkSession, data_dir: str, partitions: int = 12
) -> DataFrame:
    """Migrate the stored topics and report offsets and deliveries per consumer and partition."""
    topics = new_topics(spark, "partitioned", partitioned=True)
    offsets_table = new_table(spark, "partition-positions", SAVED_POSITION_SCHEMA)
    records = read_tables(spark, data_dir, ALL_RECORDS).drop("source_table")
    positions = get_committed_positions(read_table(spark, data_dir, POSITIONS))
    move_to_partitions(records, positions, topics, offsets_table, partitions)
    start_offsets = offsets_table.read().withColumnRenamed(
        "next_offset", "start_offset"
    )

    deliveries_table = new_table(spark, "delivered", DELIVERED_SCHEMA)
    if names := topics.names():
        start_deliveries(
            topics, names, offsets_table, deliveries_table, new_run(spark, "deliveries")
        )

    join_keys = ["consumer", *_PARTITION]
    migrated = topics.read(*names, headers={"source_offset": "bigint"})
    delivery_stats = (
        deliveries_table.read()
        .select(
            "consumer", "topic", "rec_offset", octet_length("payload").alias("bytes")
        )
        .join(
            migrated.select("topic", "rec_offset", "source_offset"),
            ["topic", "rec_offset"],
        )
        .withColumn("partition_no", partition_and_offset(partitioned=True)[0])
        .groupBy(*join_keys)
        .agg(
            count("*").alias("records_read"),
            F.sum("bytes").alias("payload_bytes"),
            F.min("source_offset").alias("first_source_offset"),
        )
    )
    report = start_offsets.join(delivery_stats, join_keys, "left").fillna(
        0, ["records_read", "payload_bytes"]
    )
    return report.join(
        offsets_table.read().withColumnRenamed("next_offset", "end_offset"), join_keys
    )
