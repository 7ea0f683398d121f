"""CLI commands for streaming jobs. Jobs run until caught up, or until stopped with ``--every``."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from brewline.cli.arguments import (
    ANY_TABLE,
    BOUND,
    CHECKPOINT,
    TRIGGER_INTERVAL,
    FOLDER,
    MULTI_LINE,
    TOPIC_NAMES,
    POSITIONS,
    QUARANTINE,
    TABLE,
    TARGET,
    THRESHOLD,
    TOPICS,
    CommandRegistry,
    argument,
    open_offset_store,
    open_quarantine,
    build_run_config,
    open_table,
    open_topics,
    read_products,
    seconds,
)
from brewline.conventions import (
    DRINKS_TOPIC,
    JOINED_TOPIC,
    NUTRITION_TOPIC,
    PRODUCTS_TOPIC,
    PUBLISH_INTERVAL,
    TOTAL_TOPICS,
)
from brewline.schemas import RECORD_SCHEMA
from brewline.session import create_literal_df
from brewline.sources.database import CurrentDrinksTable
from brewline.sources.tables import Table
from brewline.sources.topics import Topics
from brewline.streaming import (
    cleaning,
    copies,
    counts,
    current,
    database,
    exports,
    joins,
    windows,
)
from brewline.streaming.backlog import start_with_catch_up
from brewline.streaming.csv_watch import start_csv_watch
from brewline.streaming.joiner import Joiner
from brewline.streaming.router import start_router
from brewline.streaming.runner import Run
from brewline.streaming.subscriptions import Start, start_reader
from brewline.streaming.timed import start_service

StreamingQueries = list[StreamingQuery]

commands = CommandRegistry()

_RUN_ARGUMENTS = (CHECKPOINT, TRIGGER_INTERVAL)
_JOIN_INPUTS = (DRINKS_TOPIC, NUTRITION_TOPIC)
_PRODUCTS_SOURCE = argument(
    "--source", "topic of the product records", default=PRODUCTS_TOPIC
)
_DRINKS_SOURCE = argument("--source", "topic of the drinks", default=DRINKS_TOPIC)


def _start_topics_job(
    spark: SparkSession,
    args: Namespace,
    names: Sequence[str],
    job: Callable[..., StreamingQueries],
) -> StreamingQueries:
    """Start ``job(topics, run=...)``, which consumes the topics listed in ``names``."""
    topics = open_topics(spark, args)
    return start_with_catch_up(
        lambda view, run: job(view, run=run), topics, names, build_run_config(args)
    )


def _start_source_job(
    spark: SparkSession,
    args: Namespace,
    job: Callable[..., StreamingQueries],
    any_order: bool = False,
) -> StreamingQueries:
    """Start ``job(records, run=...)`` on a stream read from the ``--source`` topic."""

    def start(topics: Topics, run: Run) -> StreamingQueries:
        return job(topics.stream(args.source, any_order=any_order), run=run)

    return _start_topics_job(spark, args, [args.source], start)


def _parse_salt_buckets(text: str) -> tuple[str, int]:
    key, _, num_buckets = text.rpartition("=")
    return key, int(num_buckets)


def _parse_feed(text: str) -> tuple[str, list[str]]:
    name, topics = text.split("=")
    return name, topics.split(",")


def _start(text: str) -> Start:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


@commands.add(FOLDER, MULTI_LINE, TABLE, QUARANTINE, *_RUN_ARGUMENTS)
def watch(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Watch a directory and append new CSV files to the product table."""
    table = open_table(spark, args)
    quarantine = open_quarantine(spark, args)
    return start_csv_watch(
        args.folder, table, quarantine, build_run_config(args), args.multi_line
    )


@commands.add(TOPICS, _PRODUCTS_SOURCE, THRESHOLD, *_RUN_ARGUMENTS)
def route(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Route drinks above the calorie threshold by milk category and update both running totals."""
    job = partial(start_router, source=args.source, threshold=args.threshold)
    return _start_topics_job(spark, args, [args.source], job)


@commands.add(
    TOPICS,
    argument("--drinks", "topic of the drinks", default=DRINKS_TOPIC),
    argument("--nutrition", "topic of the nutrition records", default=NUTRITION_TOPIC),
    argument("--joined", "topic for the complete records", default=JOINED_TOPIC),
    THRESHOLD,
    BOUND,
    argument(
        "--grace", "further seconds that an input may lag", type=seconds, default="0"
    ),
    *_RUN_ARGUMENTS,
)
def join(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Split drinks by calorie band and publish each product's latest joined record."""
    input_topics = (args.drinks, args.nutrition)

    def job(topics: Topics, run: Run) -> StreamingQueries:
        join_params = args.threshold, args.bound, args.grace
        return Joiner(topics, run, *input_topics, args.joined, *join_params).start()

    return _start_topics_job(spark, args, input_topics, job)


@commands.add(
    TOPICS,
    CHECKPOINT,
    argument(
        "--every", "seconds between updates", type=seconds, default=PUBLISH_INTERVAL
    ),
)
def route_and_join(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Run the router and joiner until stopped, publishing updates at a fixed interval."""
    return _start_topics_job(
        spark, args, [PRODUCTS_TOPIC, *_JOIN_INPUTS], start_service
    )


@commands.add(
    TOPICS,
    argument(
        "--outer", "also publish the drinks that find no partner", action="store_true"
    ),
    argument(
        "--lanes",
        "KEY=N for each crowded key, instead of a plan",
        nargs="+",
        type=_parse_salt_buckets,
    ),
    BOUND,
    *_RUN_ARGUMENTS,
)
def pair(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Join the drink and nutrition streams and publish every matching pair."""
    start = joins.start_outer_join if args.outer else joins.start_join_without_grace
    buckets = dict(args.lanes or [])
    salt_plan = (
        create_literal_df(spark, rec_key=buckets.keys(), lanes=buckets.values())
        if buckets
        else None
    )
    return _start_topics_job(
        spark, args, _JOIN_INPUTS, partial(start, bound=args.bound, lanes=salt_plan)
    )


@commands.add(
    TOPICS,
    TARGET,
    argument(
        "--feeds",
        "NAME=TOPIC,... for each feed, if not the results",
        nargs="+",
        type=_parse_feed,
    ),
    *_RUN_ARGUMENTS,
)
def export(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Export topic records as text lines, with one directory per feed."""
    feeds = dict(args.feeds or exports.RESULT_FEEDS)
    job = partial(
        exports.start_export, export=exports.TextExport(spark, args.target), feeds=feeds
    )
    return _start_topics_job(
        spark, args, [name for names in feeds.values() for name in names], job
    )


@commands.add(TOPICS, TARGET, *_RUN_ARGUMENTS)
def captions(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Export each update to the two running totals as a labeled text line."""
    job = partial(exports.start_captions, export=exports.TextExport(spark, args.target))
    return _start_topics_job(spark, args, TOTAL_TOPICS, job)


@commands.add(TOPICS, TARGET, POSITIONS, *_RUN_ARGUMENTS)
def follow(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Export unconsumed drink and nutrition records as text lines."""
    job = partial(
        exports.start_following,
        export=exports.TextExport(spark, args.target),
        bookmark=open_offset_store(spark, args, exports.INPUT_CONSUMER),
    )
    return _start_topics_job(spark, args, _JOIN_INPUTS, job)


@commands.add(
    argument("reader", "name of the reader"),
    TOPICS,
    TARGET,
    TOPIC_NAMES,
    argument(
        "--start",
        "earliest, latest or a time in ISO format",
        type=_start,
        default="latest",
    ),
    POSITIONS,
    *_RUN_ARGUMENTS,
)
def subscribe(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Append topic records to a table, from the consumer's saved offsets or starting position."""
    job = partial(
        start_reader,
        names=args.names,
        bookmark=open_offset_store(spark, args, args.reader),
        start=args.start,
        write=Table(spark, args.target, RECORD_SCHEMA).append,
    )
    return _start_topics_job(spark, args, args.names, job)


@commands.add(TOPICS, TARGET, TOPIC_NAMES, *_RUN_ARGUMENTS)
def archive(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Append new topic records to an archive partitioned by topic and day."""

    def job(topics: Topics, run: Run) -> StreamingQueries:
        sources = {name: topics.stream(name, any_order=True) for name in args.names}
        return copies.start_archive(sources, args.target, run)

    return _start_topics_job(spark, args, args.names, job)


@commands.add(
    TOPICS,
    argument("copy", "where the copies go, given likewise"),
    TOPIC_NAMES,
    *_RUN_ARGUMENTS,
)
def mirror(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Mirror topics from Kafka to file storage, or vice versa."""
    job = partial(
        copies.start_mirror,
        target=open_topics(spark, args, args.copy),
        names=args.names,
    )
    return _start_topics_job(spark, args, args.names, job)


@commands.add(
    TOPICS,
    argument("url", "JDBC URL of the database"),
    argument("--name", "name of the database table", default=database.CURRENT_DRINKS),
    argument("--source", "topic of the complete records", default=JOINED_TOPIC),
    argument("--set-aside", "folder for the records that don't fit", required=True),
    *_RUN_ARGUMENTS,
)
def feed_database(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Sync the latest joined record for each key to a database table."""
    job = partial(
        database.start_database_feed,
        table=CurrentDrinksTable(spark, args.url, args.name, args.connection or {}),
        set_aside=Table(spark, args.set_aside, database.SET_ASIDE_SCHEMA),
    )
    return _start_source_job(spark, args, job)


@commands.add(TOPICS, _DRINKS_SOURCE, *_RUN_ARGUMENTS)
def drop_resends(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Deduplicate drink records, publishing the first occurrence of each to a clean topic."""
    job = partial(cleaning.start_dropping_resends, topics=open_topics(spark, args))
    return _start_source_job(spark, args, job)


@commands.add(TOPICS, ANY_TABLE, _DRINKS_SOURCE, *_RUN_ARGUMENTS)
def enrich(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Publish drinks enriched with nutrients from the product table."""
    products = read_products(spark, args)
    topics = open_topics(spark, args)
    job = partial(cleaning.start_enrichment, products=products, topics=topics)
    return _start_source_job(spark, args, job)


@commands.add(TOPICS, TARGET, _DRINKS_SOURCE, *_RUN_ARGUMENTS)
def hourly_totals(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Maintain a table of totals per hour and milk category."""
    table = windows.hourly_totals_table(spark, args.target)
    job = partial(windows.start_hourly_totals, table=table)
    return _start_source_job(spark, args, job, any_order=True)


@commands.add(TOPICS, TARGET, _DRINKS_SOURCE, *_RUN_ARGUMENTS)
def trending(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Rank the top high-calorie products by record count in each 24-hour window."""
    table = Table(spark, args.target, windows.RANKING_SCHEMA)
    return _start_source_job(
        spark, args, partial(windows.start_trending, rankings=table)
    )


@commands.add(TOPICS, TARGET, _DRINKS_SOURCE, *_RUN_ARGUMENTS)
def sessions(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Sessionize each product's records and write the sessions to a table."""
    table = Table(spark, args.target, windows.SESSION_SCHEMA)
    return _start_source_job(
        spark, args, partial(windows.start_sessions, sessions=table)
    )


@commands.add(TOPICS, TARGET, *_RUN_ARGUMENTS)
def current_products(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Maintain a table of the latest drink and nutrition values for each key."""
    table = current.current_products_table(spark, args.target)
    job = partial(current.start_current_products, table=table)
    return _start_topics_job(spark, args, _JOIN_INPUTS, job)


@commands.add(TOPICS, _PRODUCTS_SOURCE, *_RUN_ARGUMENTS)
def current_totals(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Publish totals computed from only the latest record of each variant."""
    job = partial(current.start_current_totals, topics=open_topics(spark, args))
    return _start_source_job(spark, args, job, any_order=True)


@commands.add(TOPICS, _DRINKS_SOURCE, THRESHOLD, *_RUN_ARGUMENTS)
def band_alerts(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Publish an alert when a variant moves between the low and high calorie bands."""
    topics = open_topics(spark, args)
    job = partial(current.start_band_alerts, topics=topics, threshold=args.threshold)
    return _start_source_job(spark, args, job)


@commands.add(TOPICS, TARGET, _DRINKS_SOURCE, *_RUN_ARGUMENTS)
def heavy_keys(spark: SparkSession, args: Namespace) -> StreamingQueries:
    """Maintain a table of a topic's most frequent keys (heavy hitters)."""
    table = Table(spark, args.target, counts.HEAVY_KEY_SCHEMA)
    return _start_source_job(
        spark, args, partial(counts.start_heavy_keys, heavy=table), any_order=True
    )
