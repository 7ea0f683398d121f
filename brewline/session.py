"""Spark session setup and helpers for materializing intermediate results to shared storage."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit

from brewline.sources.folders import Folder

# Allows duplicate keys in a JSON object; the last value is used.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with project defaults. Cluster sizing is left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Capturing the Python call site costs milliseconds per expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A micro-batch generates more classes than the default of 100, forcing recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # An isolated class loader would also force recompilation on every stream restart.
        "spark.sql.artifact.isolation.enabled": "false",
        # Unlike the default INT96, this type has statistics, so time filters skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        ALLOW_DUPLICATE_KEYS_SETTING: "true",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="brewline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory for the output of one run."""
    return f"{shared_folder(spark)}/brewline/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to the checkpoint directory to survive executor loss.

    They are written as Parquet, so downstream steps benefit from column pruning and joins are
    planned with accurate size statistics.
    """
    return _materialize_as_parquet(rows, work_folder(rows.sparkSession, "rows"))


class IterationCheckpointer:
    """Checkpoints a loop in which each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._folder: Folder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint."""
        spark = rows.sparkSession
        checkpoint_dir = Folder.fresh(spark, f"{shared_folder(spark)}/brewline/pass-")
        checkpointed = _materialize_as_parquet(rows, checkpoint_dir.path)
        if self._folder:
            self._folder.discard()
        self._folder = checkpoint_dir
        return checkpointed


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Pin the current partitioning of ``rows`` so that every scan reads the same input splits.

    Nothing is persisted, and the data stays in the JVM.
    """
    spark = rows.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        rows._jdf.javaRDD(), rows._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def create_literal_df(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    """Create a small DataFrame from equal-length value lists without using a Python worker."""
    arrays = (lit(list(values)).alias(name) for name, values in columns.items())
    return spark.range(0, 1, numPartitions=1).select(inline(arrays_zip(*arrays)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, for reuse across multiple writes."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, skipping any the user has already set."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
