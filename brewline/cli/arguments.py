"""Command registration, shared CLI arguments, and helpers that build sources and sinks."""

import argparse
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brewline.conventions import (
    CALORIE_THRESHOLD,
    DRINKS_TOPIC,
    JOIN_BOUND,
    NUTRITION_TOPIC,
    PRODUCTS_TOPIC,
)
from brewline.operators.csv_lines import REJECT_SCHEMA
from brewline.schemas import PRODUCT_SCHEMA
from brewline.sources.broker import BrokerTopics
from brewline.sources.database import DatabaseTable
from brewline.sources.dataset import PRODUCTS
from brewline.sources.delivery import read_delivery
from brewline.sources.positions import SAVED_POSITION_SCHEMA, Bookmark
from brewline.sources.quoted_csv import LINE_ENDS
from brewline.sources.tables import Table
from brewline.sources.topics import FolderTopics, Topics
from brewline.streaming.runner import Run

JobResult = DataFrame | list[StreamingQuery] | None
Job = Callable[[SparkSession, argparse.Namespace], JobResult]
Argument = Callable[[argparse.ArgumentParser], object]

_BROKER_SCHEME = "kafka://"
_PARTITIONED_SCHEME = "partitioned:"


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its job's name and docstring."""

    job: Job
    arguments: tuple[Argument, ...]

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        """Register this command as a subparser."""
        name = self.job.__name__.replace("_", "-")
        summary = self.job.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(job=self.job)
        for add_argument in (*self.arguments, _CONNECTION):
            add_argument(parser)


class CommandRegistry:
    """Registry of the commands defined in a module."""

    def __init__(self) -> None:
        self._commands: list[Command] = []

    def __iter__(self) -> Iterator[Command]:
        return iter(self._commands)

    def add(self, *arguments: Argument) -> Callable[[Job], Job]:
        """Return a decorator that registers a job as a command with ``arguments``."""

        def register(job: Job) -> Job:
            self._commands.append(Command(job, arguments))
            return job

        return register


def argument(name: str, description: str, **options: object) -> Argument:
    """Define a reusable CLI argument, forwarding ``options`` to ``add_argument``."""
    if "default" in options:
        description += " (default: %(default)s)"
    return lambda parser: parser.add_argument(name, help=description, **options)


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


def json_file(path: str) -> dict[str, str]:
    """Load settings from a JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


FOLDER = argument("folder", "folder of CSV files")
TABLE = argument("table", "folder of the product table")
ANY_TABLE = argument(
    "table", f"the product table: its folder, or a JDBC URL with table {PRODUCTS}"
)
TOPICS = argument(
    "topics",
    f"where the topics are: FOLDER, {_PARTITIONED_SCHEME}FOLDER or {_BROKER_SCHEME}HOST:PORT",
)
TOPIC_NAMES = argument(
    "--names",
    "topics to read",
    nargs="+",
    default=[PRODUCTS_TOPIC, DRINKS_TOPIC, NUTRITION_TOPIC],
)
MULTI_LINE = argument(
    "--multi-line",
    "let quoted fields hold line breaks; records end with this",
    choices=LINE_ENDS,
)
TARGET = argument("target", "folder to write to")
QUARANTINE = argument(
    "--quarantine", "folder of the table for invalid lines", required=True
)
POSITIONS = argument(
    "--positions", "folder in which the reader keeps its position", required=True
)
CHECKPOINT = argument(
    "--checkpoint", "folder from which the job resumes", required=True
)
TRIGGER_INTERVAL = argument(
    "--every", "keep running, with this many seconds between batches", type=seconds
)
THRESHOLD = argument(
    "--threshold", "calorie threshold", type=int, default=CALORIE_THRESHOLD
)
BOUND = argument(
    "--bound", "time bound of the join in seconds", type=seconds, default=JOIN_BOUND
)
OUTPUT = argument(
    "--output", "write the result to this new folder as Parquet, instead of showing it"
)
_CONNECTION = argument(
    "--connection",
    "JSON file of database or broker settings, such as a login",
    type=json_file,
)


def open_topics(
    spark: SparkSession, args: argparse.Namespace, uri: str | None = None
) -> Topics:
    """Open the Kafka or file-based topics at ``uri``, which defaults to ``args.topics``."""
    uri = uri or args.topics
    if uri.startswith(_BROKER_SCHEME):
        return BrokerTopics(
            spark, uri.removeprefix(_BROKER_SCHEME), args.connection or {}
        )
    path = uri.removeprefix(_PARTITIONED_SCHEME)
    return FolderTopics(spark, path, partitioned=path != uri)


def read_input_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the files in ``args.folder`` as numbered lines."""
    return read_delivery(spark, args.folder, multi_line=args.multi_line)


def open_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    """Open the file-based product table."""
    return Table(spark, args.table, PRODUCT_SCHEMA)


def open_any_table(
    spark: SparkSession, args: argparse.Namespace
) -> Table | DatabaseTable:
    """Open the product table from a directory or a JDBC URL."""
    if args.table.startswith("jdbc:"):
        return DatabaseTable(spark, args.table, PRODUCTS, args.connection or {})
    return open_table(spark, args)


def read_products(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read products from a table directory, a JDBC URL or a plain ``.parquet`` path."""
    if args.table.endswith(".parquet"):
        return spark.read.schema(PRODUCT_SCHEMA).parquet(args.table)
    table = open_any_table(spark, args)
    if isinstance(table, Table) and table.last_commit() is None:
        raise SystemExit(f"There is no table at {args.table}.")
    return table.read()


def open_quarantine(spark: SparkSession, args: argparse.Namespace) -> Table:
    """Open the quarantine table for rejected lines."""
    return Table(spark, args.quarantine, REJECT_SCHEMA)


def open_positions(spark: SparkSession, args: argparse.Namespace) -> Table:
    """Open the table that stores consumer offsets."""
    return Table(spark, args.positions, SAVED_POSITION_SCHEMA, prune=True)


def open_offset_store(
    spark: SparkSession, args: argparse.Namespace, consumer: str
) -> Bookmark:
    """Open the offset store for ``consumer``."""
    partitioned = open_topics(spark, args).partitioned
    return Bookmark(consumer, open_positions(spark, args), partitioned=partitioned)


def build_run_config(args: argparse.Namespace) -> Run:
    """Build the streaming run config from the checkpoint location and trigger interval."""
    return Run(args.checkpoint, args.every)
