"""Topic and consumer monitoring: sizes, previews, consumer lag and late-arriving records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    unix_millis,
    zeroifnull,
)

from brewline.conventions import JOIN_BOUND, JOINED_TOPIC
from brewline.operators.keyed import join_lookup, union_all
from brewline.operators.lateness import is_late, with_stream_time
from brewline.session import materialize
from brewline.sources.dataset import (
    ALL_RECORDS,
    JOIN_INPUTS,
    POSITIONS,
    RESULT_RECORDS,
    read_table,
    read_tables,
)
from brewline.sources.positions import (
    SAVED_POSITION_SCHEMA,
    Bookmark,
    is_unread,
    partition_and_offset,
    get_committed_positions,
)
from brewline.sources.tables import new_table, write_new_table

COUNTER_CONSUMER = "joined_counter"

_OFFSET_RANGES = 1 << 16


def summarise_topics(records: DataFrame) -> DataFrame:
    """Return record, key, tombstone and byte counts per topic, with offset and time ranges."""
    return records.groupBy("topic").agg(
        count("*").alias("records"),
        count_distinct("rec_key").alias("distinct_keys"),
        count_if(isnull("rec_key")).alias("null_keys"),
        count_if(isnull("payload")).alias("null_payloads"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        F.min("rec_offset").alias("first_offset"),
        F.max("rec_offset").alias("last_offset"),
        F.min("rec_time").alias("first_time"),
        F.max("rec_time").alias("last_time"),
    )


def count_and_preview(
    records: DataFrame, topic: str, bookmark: Bookmark, preview: int = 5
) -> DataFrame:
    """Count and preview the ``records`` in ``topic``, and advance ``bookmark`` to the end offsets.

    The row with ``place`` 0 holds the total and unread record counts. Rows from ``place`` 1 onward
    are the ``preview`` records with the lowest offsets.
    """
    records = records.filter(col("topic") == topic)
    is_new = is_unread(bookmark.positions([topic]), bookmark.partitioned)
    per_partition = materialize(
        records.groupBy(
            "topic", partition_and_offset(bookmark.partitioned)[0].alias("partition_no")
        ).agg(
            count("*").alias("records"),
            count_if(is_new).alias("new_records"),
            F.max("rec_offset").alias("rec_offset"),
        )
    )
    bookmark.advance(per_partition)
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("records", "new_records"))
    counts = per_partition.agg(lit(0).alias("place"), *sums)

    head = (
        records.select("rec_offset", "rec_key", "payload")
        .orderBy("rec_offset")
        .limit(preview)
    )
    collected = head.agg(sort_array(collect_list(struct("*"))).alias("records"))
    preview_rows = collected.select(posexplode("records")).select(
        (col("pos") + 1).alias("place"), "col.*"
    )
    return union_all([counts, preview_rows])


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer's lag per topic from its last committed offset.

    Offsets have gaps, so lag is measured by counting records. ``read_again`` counts the records
    that the consumer had already passed before its offset was rewound.
    """
    group_keys = ["consumer", "topic"]
    positions = get_committed_positions(commits)
    lag = (
        join_lookup(records, positions, ["topic"])
        .filter(col("rec_offset") >= col("next_offset"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("unread"),
            F.min("rec_time").alias("oldest_unread"),
            count_if(col("rec_offset") < col("furthest")).alias("read_again"),
        )
    )
    return positions.drop("furthest").join(lag, group_keys, "left").fillna(0)


def find_late_records(
    records: DataFrame, source: str, bound: timedelta = JOIN_BOUND
) -> DataFrame:
    """Return the records that arrived after their join window closed, with their lateness.

    Each value of the ``source`` column is a separate log. Only offsets and timestamps are sorted;
    the keys and payloads of the few late records are joined back afterwards.
    """
    late_ms = unix_millis("stream_time") - unix_millis("rec_time")
    stream_times = with_stream_time(
        records.select(source, "rec_offset", "rec_time"), source
    )
    late = materialize(
        stream_times.filter(is_late(bound)).withColumn("late_ms", late_ms)
    )

    # A late record is older than nearly all records at nearby offsets, so a timestamp cutoff for
    # each of a fixed number of offset ranges prunes most other payloads before the join.
    offset = col("rec_offset").cast("double")
    min_offset, max_offset = (
        value or 0.0 for value in late.agg(F.min(offset), F.max(offset)).first()
    )
    range_index = floor(
        (offset - min_offset) / (max_offset - min_offset + 1) * _OFFSET_RANGES
    )
    bucket = pmod(F.hash(source, range_index), lit(16 * _OFFSET_RANGES)).alias("_slot")
    cutoffs = late.groupBy(bucket).agg(F.max("rec_time").alias("_limit"))
    bucketed = records.select("*", bucket).join(broadcast(cutoffs), "_slot")
    candidates = bucketed.filter(col("rec_time") <= col("_limit")).drop(
        "_slot", "_limit"
    )
    return candidates.join(
        late.drop("rec_time").hint("shuffle_hash"), [source, "rec_offset"]
    )


def topic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every stored topic."""
    return summarise_topics(read_tables(spark, data_dir, ALL_RECORDS))


def count_and_preview_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joined topic's records, in total and since the last run; preview the first five."""
    offsets_table = new_table(spark, "counter-position", SAVED_POSITION_SCHEMA)
    offsets = Bookmark(
        COUNTER_CONSUMER, offsets_table, read_table(spark, data_dir, POSITIONS)
    )
    return count_and_preview(
        read_table(spark, data_dir, RESULT_RECORDS), JOINED_TOPIC, offsets
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each consumer has left to process."""
    return compute_consumer_lag(
        read_table(spark, data_dir, POSITIONS),
        read_tables(spark, data_dir, ALL_RECORDS),
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records that a join with no grace period drops and store them in full for replay."""
    late = write_new_table(
        find_late_records(read_tables(spark, data_dir, JOIN_INPUTS), "source_table"),
        "late",
    )
    return late.read().select(
        "source_table", "rec_offset", "rec_key", "rec_time", "stream_time", "late_ms"
    )
