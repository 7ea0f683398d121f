"""Staging of rows between two streaming queries that Spark can't chain into a single query."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brewline.streaming.runner import BatchWriter, Run

_POLL_INTERVAL = timedelta(seconds=1)


class StagingTable:
    """A table under the job's checkpoint that retains only rows the downstream query may need."""

    def __init__(self, spark: SparkSession, run: Run, name: str, schema: str) -> None:
        self.table = run.table(spark, name, schema)
        self._run = run
        self._newest_after_batches = [0, 0]

    def stream(self) -> DataFrame:
        """Stream the rows the upstream query appends to ``table``, in whole batches."""
        return self.table.stream(first=1)

    def continue_with(
        self,
        upstream: StreamingQuery,
        name: str,
        stream: DataFrame,
        write: BatchWriter,
        mode: str = "append",
    ) -> list[StreamingQuery]:
        """Start the downstream query with ``Run.each_batch`` once ``upstream`` has caught up.

        With a processing-time trigger, the downstream query polls frequently to avoid adding a
        full trigger interval of latency.
        """

        def write_and_release(batch: DataFrame, tag: str) -> None:
            # Rows present two batches ago were consumed by the previous batch, which is committed.
            self.table.release(self._newest_after_batches[0])
            write(batch, tag)
            self._newest_after_batches = [self._newest_after_batches[1], self._newest()]

        run = replace(
            self._run, every=self._run.every and min(self._run.every, _POLL_INTERVAL)
        )
        run.catch_up(upstream)
        queries = run.catch_up(
            upstream, run.each_batch(name, stream, write_and_release, mode)
        )
        if not run.every:
            self.table.release(self._newest())
        return queries

    def _newest(self) -> int:
        """Return the latest commit number, or 0 if there is none.

        This commit is always retained, because its tag is used to detect a retried upstream batch.
        """
        last_commit = self.table.last_commit()
        return last_commit.number if last_commit else 0
