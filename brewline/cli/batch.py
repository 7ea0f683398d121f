"""CLI commands for batch jobs."""

import inspect
from argparse import Namespace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from brewline.cli.arguments import (
    ANY_TABLE,
    BOUND,
    CHECKPOINT,
    FOLDER,
    MULTI_LINE,
    TOPIC_NAMES,
    OUTPUT,
    POSITIONS,
    QUARANTINE,
    TABLE,
    TARGET,
    THRESHOLD,
    TOPICS,
    CommandRegistry,
    argument,
    open_any_table,
    open_offset_store,
    read_input_lines,
    open_positions,
    open_quarantine,
    open_table,
    open_topics,
    read_products,
)
from brewline.conventions import (
    DRINKS_TOPIC,
    JOINED_TOPIC,
    NUTRITION_TOPIC,
    PRODUCTS_TOPIC,
    UNKEYED_PRODUCTS_TOPIC,
)
from brewline.plans.catalog.reports import report_products
from brewline.plans.ingest.database import copy_to_database
from brewline.plans.ingest.flow import run_flow
from brewline.plans.ingest.load import load_accepted_files, load_products
from brewline.plans.ingest.merge import diff_delivery, merge_delivery
from brewline.plans.ingest.publish import (
    publish_delivery,
    publish_products,
    publish_trial_pairs,
)
from brewline.plans.joins.backfill import backfill_range, complete_drinks_table
from brewline.plans.topics.audits import reconcile_counts
from brewline.plans.topics.dumps import MALFORMED_SCHEMA, dump_records, restore_records
from brewline.plans.topics.monitoring import COUNTER_CONSUMER, count_and_preview
from brewline.plans.topics.retention import (
    PURGE_LOG_SCHEMA,
    RETENTION,
    expire_topics,
    purge_withdrawn,
)
from brewline.queries import all_queries
from brewline.schemas import LINE_SCHEMA, PRODUCT_SCHEMA
from brewline.sources.database import DatabaseTable
from brewline.sources.dataset import PRODUCTS
from brewline.sources.positions import SAVED_POSITION_SCHEMA
from brewline.sources.quoted_csv import LINE_ENDS
from brewline.sources.tables import Table
from brewline.sources.topics import FolderTopics
from brewline.streaming.copies import read_archive, restore_days
from brewline.streaming.partitions import move_to_partitions

commands = CommandRegistry()

_TOPIC_FOLDER = argument("topics", "folder of the topics")


@commands.add(
    FOLDER,
    MULTI_LINE,
    ANY_TABLE,
    QUARANTINE,
    argument(
        "--strict",
        "fail, and keep the old table, if any line is invalid",
        action="store_true",
    ),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the product table with the valid lines of a delivery."""
    lines = read_input_lines(spark, args)
    load_products(
        lines, open_any_table(spark, args), open_quarantine(spark, args), args.strict
    )


@commands.add(
    FOLDER,
    MULTI_LINE,
    TABLE,
    argument("--refused", "folder for the lines of refused files", required=True),
    OUTPUT,
)
def load_by_file(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the product table with the delivery files that have no invalid lines."""
    rejects_table = Table(spark, args.refused, LINE_SCHEMA)
    return load_accepted_files(
        read_input_lines(spark, args), open_table(spark, args), rejects_table
    )


@commands.add(FOLDER, MULTI_LINE, TABLE, QUARANTINE, OUTPUT)
def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a delivery into the product table, preserving existing IDs."""
    lines = read_input_lines(spark, args)
    merged = merge_delivery(
        lines, open_table(spark, args), open_quarantine(spark, args)
    )
    return merged.groupBy("outcome").count()


@commands.add(FOLDER, MULTI_LINE, ANY_TABLE, OUTPUT)
def diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what loading a delivery would add, remove and change."""
    return diff_delivery(read_products(spark, args), read_input_lines(spark, args))


@commands.add(
    TABLE,
    argument("url", "JDBC URL of the database"),
    argument("--set-aside", "folder for the rows that don't fit", required=True),
    argument("--name", "name of the database table", default=PRODUCTS),
    argument("--connections", "connections to use at once", type=int, default=8),
)
def to_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with the product table."""
    target = DatabaseTable(
        spark, args.url, args.name, args.connection or {}, args.connections
    )
    copy_to_database(
        read_products(spark, args), target, Table(spark, args.set_aside, PRODUCT_SCHEMA)
    )


@commands.add(
    ANY_TABLE, TOPICS, argument("--topic", "topic to append to", default=PRODUCTS_TOPIC)
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the product table as drink records keyed by name."""
    publish_products(read_products(spark, args), open_topics(spark, args), args.topic)


@commands.add(
    FOLDER,
    MULTI_LINE,
    TOPICS,
    QUARANTINE,
    argument("--topic", "topic to append to", default=UNKEYED_PRODUCTS_TOPIC),
)
def publish_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish a delivery as unkeyed 15-field records, bypassing the product table."""
    lines = read_input_lines(spark, args)
    publish_delivery(
        lines, open_topics(spark, args), open_quarantine(spark, args), args.topic
    )


@commands.add(
    TOPICS,
    argument("--products", "how many products to make up", type=int, default=100),
    argument("--seed", "seed of the made-up values", type=int, default=0),
)
def generate(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic drink and nutrition records for testing the joiner."""
    name_col = format_string("Product%d", "id").alias("product_name")
    product_names = spark.range(1, args.products + 1).select(name_col)
    publish_trial_pairs(product_names, open_topics(spark, args), args.seed)


@commands.add(
    FOLDER,
    TABLE,
    _TOPIC_FOLDER,
    argument(
        "--delivery", "name of the delivery; rerun with it to resume", required=True
    ),
    QUARANTINE,
    CHECKPOINT,
    THRESHOLD,
    OUTPUT,
)
def flow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery, publish and route it, and verify the topics against the table."""
    return run_flow(
        args.folder,
        args.delivery,
        open_table(spark, args),
        open_quarantine(spark, args),
        FolderTopics(spark, args.topics),
        args.checkpoint,
        args.threshold,
    )


@commands.add(ANY_TABLE, THRESHOLD, OUTPUT)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report product counts: total, above the calorie threshold, and per milk category."""
    return report_products(read_products(spark, args), args.threshold)


@commands.add(ANY_TABLE, TOPICS, THRESHOLD, OUTPUT)
def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile product counts per milk category with the record counts of the milk topics."""
    return reconcile_counts(
        read_products(spark, args), open_topics(spark, args), args.threshold
    )


@commands.add(
    TOPICS,
    POSITIONS,
    argument("--topic", "topic to count", default=JOINED_TOPIC),
    argument("--preview", "how many records to show", type=int, default=5),
    OUTPUT,
)
def count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count a topic's records, in total and since the last run, and preview the first few."""
    records = open_topics(spark, args).read(args.topic)
    offset_store = open_offset_store(spark, args, COUNTER_CONSUMER)
    return count_and_preview(records, args.topic, offset_store, args.preview)


@commands.add(
    TOPICS,
    TARGET,
    argument("--start", "first send time, in ISO format", type=datetime.fromisoformat),
    argument(
        "--end", "send time to stop before, in ISO format", type=datetime.fromisoformat
    ),
    argument("--periods", "how many steps to take", type=int, default=2),
    BOUND,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest joined drink records in a time range into a typed table."""
    topics = open_topics(spark, args)
    table = complete_drinks_table(spark, args.target)
    drinks = topics.read(DRINKS_TOPIC)
    nutrition = topics.read(NUTRITION_TOPIC)
    backfill_range(
        drinks, nutrition, table, args.start, args.end, args.periods, args.bound
    )


@commands.add(
    argument("archive", "folder of the archive"),
    TOPICS,
    argument(
        "--first-day",
        "first UTC date to restore",
        type=date.fromisoformat,
        required=True,
    ),
    argument(
        "--last-day", "last UTC date to restore", type=date.fromisoformat, required=True
    ),
)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore archived records in a date range to their topics for replay."""
    archive = read_archive(spark, args.archive)
    restore_days(archive, open_topics(spark, args), args.first_day, args.last_day)


@commands.add(
    TOPICS,
    TARGET,
    TOPIC_NAMES,
    argument("--line-end", "how records end", choices=LINE_ENDS, default="LF"),
)
def dump(spark: SparkSession, args: Namespace) -> None:
    """Dump each topic to a directory of CSV files."""
    for topic in args.names:
        dump_records(
            open_topics(spark, args).read(topic),
            f"{args.target}/{topic}",
            args.line_end,
        )


@commands.add(
    argument("dump", "folder that the command 'dump' wrote"),
    TOPICS,
    TOPIC_NAMES,
    QUARANTINE,
)
def restore_dump(spark: SparkSession, args: Namespace) -> None:
    """Restore CSV dumps into empty topics, checking that no record is missing."""
    quarantine = Table(spark, args.quarantine, MALFORMED_SCHEMA)
    for topic in args.names:
        restore_records(f"{args.dump}/{topic}", open_topics(spark, args), quarantine)


@commands.add(
    _TOPIC_FOLDER,
    POSITIONS,
    argument("--days", "how long records are kept", type=float, default=RETENTION.days),
    OUTPUT,
)
def expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete expired records from all topics, retaining unconsumed records and current values."""
    topics = FolderTopics(spark, args.topics)
    offsets = open_positions(spark, args).read()
    return expire_topics(topics, topics.names(), offsets, timedelta(days=args.days))


@commands.add(
    TABLE,
    _TOPIC_FOLDER,
    argument("--log", "folder of the log of removals", required=True),
    OUTPUT,
)
def purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete withdrawn products from the product table and from all topics."""
    topics = FolderTopics(spark, args.topics)
    tables = {
        f"topic.{name}": topics.table(name) for name in {DRINKS_TOPIC, *topics.names()}
    }
    purge_log = Table(spark, args.log, PURGE_LOG_SCHEMA)
    return purge_withdrawn(
        open_table(spark, args), tables, f"topic.{DRINKS_TOPIC}", purge_log
    )


@commands.add(
    _TOPIC_FOLDER,
    TARGET,
    POSITIONS,
    argument(
        "--new-positions", "folder for the positions in the new topics", required=True
    ),
    argument("--partitions", "partitions of each new topic", type=int, default=12),
)
def partition(spark: SparkSession, args: Namespace) -> None:
    """Copy all topics into partitioned topics and migrate their consumer offsets."""
    topics = FolderTopics(spark, args.topics)
    move_to_partitions(
        topics.read(*topics.names()),
        open_positions(spark, args).read(),
        FolderTopics(spark, args.target, partitioned=True),
        Table(spark, args.new_positions, SAVED_POSITION_SCHEMA),
        args.partitions,
    )


@commands.add(
    argument(
        "name",
        "a name from the command 'queries'",
        metavar="NAME",
        choices=all_queries(),
    ),
    argument("data_dir", "folder of the stored tables"),
    OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against the tables in a data directory."""
    return all_queries()[args.name](spark, args.data_dir)


@commands.add()
def queries(spark: SparkSession, args: Namespace) -> None:
    """List the available queries."""
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
