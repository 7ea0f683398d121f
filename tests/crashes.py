"""Fault injection for testing streaming job recovery."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from brewline.sources.folders import Folder
from brewline.streaming.runner import Run

_MESSAGE = "simulated crash"


def crash_after_every_commit(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[str]:
    """Fail the micro-batch after each commit and restart its query from the checkpoint.

    Returns a list to which the committed path is appended on every crash.
    """
    crash_paths: list[str] = []
    original_move_to = Folder.move_to
    original_start = Run.start

    def move_and_crash(folder, target):
        original_move_to(folder, target)
        if spark.sparkContext.getLocalProperty("sql.streaming.queryId"):
            crash_paths.append(target.path)
            raise RuntimeError(_MESSAGE)

    def start_with_retries(run, *args):
        while True:
            query = original_start(run, *args)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                if _MESSAGE not in str(error):
                    raise

    monkeypatch.setattr(Folder, "move_to", move_and_crash)
    monkeypatch.setattr(Run, "start", start_with_retries)
    return crash_paths
