"""Retention jobs that delete expired records and withdrawn products from stored topics.

Both jobs overwrite a table in a single atomic commit, so a failure leaves it intact, and retained
rows keep their ids and offsets. Only files written by the current run are physically deleted; the
directories that ``Table.history`` lists before the first live commit are left for their owner to
clean up.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from brewline.conventions import JOINED_TOPIC, TOTAL_TOPICS
from brewline.operators.decode import with_fields
from brewline.operators.keyed import latest_per_key, join_lookup, union_tagged
from brewline.session import materialize
from brewline.sources.dataset import (
    ALL_RECORDS,
    DRINKS,
    POSITIONS,
    PRODUCTS,
    read_table,
    read_tables,
)
from brewline.sources.positions import get_committed_positions
from brewline.sources.tables import Table, new_table, write_new_table
from brewline.sources.topics import FolderTopics, get_end_offset, new_topics

RETENTION = timedelta(days=7)

# Topics in which the latest record for a key is its current value.
COMPACTED_TOPICS = (JOINED_TOPIC, *TOTAL_TOPICS)

PURGE_LOG_SCHEMA = (
    "product_name string, source_table string, withdrawn_at timestamp, removed bigint"
)


def expire_topics(
    topics: FolderTopics,
    names: Sequence[str],
    positions: DataFrame,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Apply retention to single-partition topics and return ``kept`` and ``removed`` counts.

    A record is retained if it is ``recent`` (within ``retention`` of its topic's latest record),
    ``unread`` by a consumer in ``positions``, or the ``current`` value of its key in a compacted
    topic. The reason is stored in the ``kept_as`` header.
    """
    if topics.partitioned:
        raise ValueError("Only topics with a single partition can expire.")
    records = topics.read_whole(*names)
    time_us = unix_micros("rec_time")
    offset = col("rec_offset")
    topic = col("topic")
    topic_stats = materialize(
        records.groupBy("topic").agg(
            count("*").alias("held"), F.max(time_us).alias("newest")
        )
    )
    min_offsets = positions.groupBy("topic").agg(
        F.min("next_offset").alias("unread_from")
    )

    # Each topic has only two cutoff values, so inline them as literals to avoid a join.
    reason = lit(None).cast("string")
    for bounds in topic_stats.join(min_offsets, "topic", "left").collect():
        is_recent = time_us >= bounds.newest - retention // timedelta(microseconds=1)
        topic_reason = when(is_recent, "recent").when(
            offset >= lit(bounds.unread_from), "unread"
        )
        reason = when(topic == bounds.topic, topic_reason).otherwise(reason)
    classified = records.withColumn("kept_as", reason)

    is_compactable = topic.isin(*COMPACTED_TOPICS) & isnotnull("rec_key")
    compactable = classified.filter(is_compactable)
    latest_offsets = compactable.groupBy("topic", "rec_key").agg(
        F.max(offset).alias("_last")
    )
    final_reason = coalesce("kept_as", when(offset == col("_last"), "current"))
    compactable = join_lookup(
        compactable, latest_offsets, ["topic", "rec_key"]
    ).withColumn("kept_as", final_reason)
    retained = (
        classified.filter(~is_compactable)
        .unionByName(compactable.drop("_last"))
        .dropna(subset="kept_as")
    )
    topics.keep_only(retained, names)

    retained_counts = topics.read(*names).groupBy("topic").agg(count("*").alias("kept"))
    removed_count = (col("held") - col("kept")).alias("removed")
    return topic_stats.join(retained_counts, "topic").select(
        "topic", "kept", removed_count
    )


def find_withdrawn_products(drinks: DataFrame) -> DataFrame:
    """Return ``product_name`` and ``withdrawn_at`` for keys whose latest record is a tombstone."""
    keyed_records = drinks.dropna(subset="rec_key").select(
        "rec_key", "rec_time", "rec_offset", isnull("payload").alias("deletes")
    )
    tombstones = latest_per_key(
        keyed_records, ["rec_key"], ["rec_time", "rec_offset"]
    ).filter("deletes")
    return tombstones.select("rec_key", "rec_time").toDF("product_name", "withdrawn_at")


def purge_withdrawn(
    products: Table, topics: Mapping[str, Table], drinks_topic: str, audit_log: Table
) -> DataFrame:
    """Delete the products tombstoned in ``drinks_topic``, along with their earlier records.

    Tombstones are retained, so rerunning an interrupted purge finds the same products and
    completes. Each table's pending deletion counts are written to ``audit_log`` first, exactly
    once. Returns the ``removed`` and ``remaining`` row counts per withdrawn product and table.
    """
    withdrawn = materialize(find_withdrawn_products(topics[drinks_topic].read()))
    counts_by_table = {}
    for table_name, table in {PRODUCTS: products, **topics}.items():
        counts_before = materialize(
            _count_purge_results(_mark_for_purge(table.read(), withdrawn))
        )
        if not (purge_counts := counts_before.filter(col("removed") > 0)).isEmpty():
            log_entries = purge_counts.drop("remaining").withColumn(
                "source_table", lit(table_name)
            )
            audit_log.append(log_entries, f"{table_name}-{table.last_commit().tag}")
            rows = table.read_whole()
            retained = (
                _mark_for_purge(rows, withdrawn)
                .filter("NOT _doomed")
                .select(*rows.columns)
            )
            table.rewrite(
                retained, None if table is products else get_end_offset(table)
            )

        counts_after = _count_purge_results(_mark_for_purge(table.read(), withdrawn))
        expected = counts_before.filter(col("remaining") > 0).withColumn(
            "removed", lit(0)
        )
        if (
            not counts_after.union(expected)
            .groupBy(*counts_after.columns)
            .count()
            .filter("count != 2")
            .isEmpty()
        ):
            raise RuntimeError(
                f"{table.path} doesn't hold what the purge should have left."
            )
        counts_by_table[table_name] = withdrawn.join(
            counts_before, withdrawn.columns, "left"
        ).fillna(0)
    return union_tagged(counts_by_table, "source_table").select(
        "product_name", "source_table", "withdrawn_at", "removed", "remaining"
    )


def _mark_for_purge(rows: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Add the product name (``_name``), its ``_withdrawn_at`` and a delete flag (``_doomed``)."""
    if "rec_key" in rows.columns:
        # Parse the payload only for records with a null key.
        unkeyed_payload = when(isnull("rec_key"), col("payload")).alias("payload")
        parsed = with_fields(
            rows.select(struct("*").alias("row"), unkeyed_payload), "product_name"
        )
        with_name = parsed.select(
            "row.*", coalesce("row.rec_key", "product_name").alias("_name")
        )
        is_purgeable = isnotnull("payload") & (col("rec_time") <= col("_withdrawn_at"))
    else:
        with_name = rows.withColumn("_name", col("product_name"))
        is_purgeable = lit(True)
    joined = join_lookup(with_name, withdrawn.toDF("_name", "_withdrawn_at"), ["_name"])
    return joined.withColumn("_doomed", isnotnull("_withdrawn_at") & is_purgeable)


def _count_purge_results(marked: DataFrame) -> DataFrame:
    group_cols = col("_name").alias("product_name"), col("_withdrawn_at").alias(
        "withdrawn_at"
    )
    should_purge = col("_doomed")
    grouped = marked.dropna(subset="_withdrawn_at").groupBy(*group_cols)
    return grouped.agg(
        count_if(should_purge).alias("removed"),
        count_if(~should_purge).alias("remaining"),
    )


def expire_stored_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention to a copy of each topic and return retained records and reasons."""
    topics = new_topics(spark, "expiring")
    topics.forward(read_tables(spark, data_dir, ALL_RECORDS).drop("source_table"))
    positions = get_committed_positions(read_table(spark, data_dir, POSITIONS))
    write_new_table(expire_topics(topics, topics.names(), positions), "expiry-report")
    return topics.read(*topics.names(), headers={"kept_as": "string"}).select(
        "topic", "rec_offset", "rec_key", "payload", "rec_time", "kept_as"
    )


def purge_withdrawn_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge withdrawn products from copies of the product table and topics, and return counts."""
    topic_tables = {
        name: write_new_table(read_table(spark, data_dir, name), name)
        for name in ALL_RECORDS
    }
    products = write_new_table(read_table(spark, data_dir, PRODUCTS), "products")
    audit_log = new_table(spark, "purge-log", PURGE_LOG_SCHEMA)
    return purge_withdrawn(products, topic_tables, DRINKS, audit_log)
