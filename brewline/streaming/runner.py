"""Utilities for starting and managing a job's streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brewline.functions.times import duration
from brewline.session import default_settings, is_local, work_folder
from brewline.sources.tables import Table

BatchWriter = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.05
_STATE_SETTINGS = {
    # Keep state on disk instead of on the JVM heap, with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per partition for stream-stream joins, instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Merge sessions within each task first, so a hot key shuffles fewer rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job. Reusing the ``checkpoint`` directory resumes the job.

    If ``every`` is set, the job keeps running with that processing-time trigger interval.
    Otherwise, it processes all available data and stops.
    """

    checkpoint: str
    every: timedelta | None = None
    _tables: dict[str, Table] = field(default_factory=dict, repr=False, compare=False)

    def part(self, name: str) -> "Run":
        """Return a run for a sub-job, checkpointed in a subdirectory of this run's checkpoint."""
        return replace(self, checkpoint=self.path(name))

    def path(self, name: str) -> str:
        """Return the checkpoint path for the query or state table ``name``."""
        return f"{self.checkpoint}/{name}"

    def state_table(self, spark: SparkSession, name: str, schema: str) -> Table:
        """Return a small table for state kept across micro-batches, such as running totals."""
        return self.table(spark, name, schema, prune=True)

    def table(
        self, spark: SparkSession, name: str, schema: str, prune: bool = False
    ) -> Table:
        """Return a table under the checkpoint that tracks its writes across query restarts."""
        path = self.path(name)
        return self._tables.setdefault(path, Table(spark, path, schema, prune=prune))

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        write: BatchWriter,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``write`` with each micro-batch and its batch tag.

        The tag is stable when a batch is retried, and unique across queries and fresh checkpoints.
        Tables and topics use it as an idempotency key to write each batch exactly once.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write(batch_df, f"{query_id}-{batch_id}")

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        return self.start(stream_df.sparkSession, name, writer, settings)

    def start(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query with this run's checkpoint, trigger, state settings and ``settings``."""
        trigger = (
            {"processingTime": duration(self.every)}
            if self.every
            else {"availableNow": True}
        )
        settings = {**_STATE_SETTINGS, **(settings or {})}
        if is_local(spark):
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            return writer.trigger(**trigger).start(checkpointLocation=self.path(name))

    def catch_up(self, *queries: StreamingQuery) -> list[StreamingQuery]:
        """Block until ``queries`` have processed the data available when they started.

        If one fails, the others are stopped and its error is raised.
        """
        try:
            for query in queries:
                while not query.awaitTermination(_POLL_SECONDS):
                    if self.every and _has_triggered(query):
                        break
        except BaseException:
            stop_all(queries)
            raise
        return list(queries)


def new_run(
    spark: SparkSession, label: str, trigger_interval: timedelta | None = None
) -> Run:
    """Create a run with a fresh checkpoint in the shared work directory."""
    return Run(work_folder(spark, f"{label}-checkpoint"), trigger_interval)


def await_any_and_stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until any of ``queries`` terminates or fails, then stop the rest."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        stop_all(queries)


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Stop ``queries``. They can be resumed from their checkpoints."""
    for query in queries:
        query.stop()


def _has_triggered(query: StreamingQuery) -> bool:
    return query.lastProgress is not None or query.status["message"].startswith(
        "Waiting"
    )
