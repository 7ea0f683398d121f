"""Command-line interface with one subcommand per job."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brewline.cli import batch, streams
from brewline.cli.arguments import JobResult
from brewline.plans.ingest.flow import TopicsInUse
from brewline.plans.topics.dumps import IncompleteDump
from brewline.session import build_session
from brewline.streaming.runner import await_any_and_stop_all

_SHOW_NUM_ROWS = 50
_SHOW_TRUNCATE_WIDTH = 120


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all batch and streaming subcommands."""
    parser = argparse.ArgumentParser(
        prog="brewline", description="Spark jobs for drink records."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in (*batch.commands, *streams.commands):
        command.add_to(subparsers)
    return parser


def _handle_result(result: JobResult, args: argparse.Namespace) -> None:
    if isinstance(result, DataFrame):
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(_SHOW_NUM_ROWS, _SHOW_TRUNCATE_WIDTH)
    elif result:
        await_any_and_stop_all(result)
