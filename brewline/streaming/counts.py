"""Running record counts for a stream: per topic, and for heavy-hitter keys."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, count, inline, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from brewline.sources.dataset import DRINKS, RESULT_RECORDS, stream_table
from brewline.sources.tables import Table, new_table
from brewline.streaming.runner import Run, new_run

TOPIC_COUNT_SCHEMA = "topic string, records bigint"
HEAVY_KEY_SCHEMA = "rec_key string, estimated_records bigint, keyed_records bigint"

# A frequent-items sketch tracking m keys over n records has an error below 3.5 n / m. Tracking this
# many keys per reportable key keeps the error under 10% of the smallest reported count.
_TRACKED_PER_REPORTED = 35


def start_topic_counts(
    records: DataFrame, counts: Table, run: Run
) -> list[StreamingQuery]:
    """Maintain a running record count per topic in ``counts``."""
    totals = records.groupBy("topic").agg(count("*").alias("records"))
    return run.catch_up(run.each_batch("counts", totals, counts.replace, "complete"))


def start_heavy_keys(
    records: DataFrame, heavy: Table, run: Run, share: float = 0.0015
) -> list[StreamingQuery]:
    """Maintain in ``heavy`` the keys estimated to account for at least ``share`` of keyed records.

    The state is a single frequent-items sketch. Its size depends only on ``share``, and its error
    bound holds regardless of how the stream is split into micro-batches and tasks.
    """
    k = math.ceil(2 / share)
    max_tracked = math.ceil(_TRACKED_PER_REPORTED / share)
    top_k = call_function("approx_top_k", col("rec_key"), lit(k), lit(max_tracked))
    estimates = (
        records.filter(isnotnull("rec_key"))
        .agg(top_k.alias("top"), count("*").alias("keyed_records"))
        .select(inline("top").alias("rec_key", "estimated_records"), "keyed_records")
        .filter(col("estimated_records") >= share * col("keyed_records"))
    )
    return run.catch_up(
        run.each_batch("heavy-keys", estimates, heavy.replace, "complete")
    )


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each result topic using a streaming aggregation."""
    counts = new_table(spark, "topic-counts", TOPIC_COUNT_SCHEMA)
    records = stream_table(spark, data_dir, RESULT_RECORDS)
    start_topic_counts(records, counts, new_run(spark, "topic-counts"))
    return counts.read()


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter keys of the stored drink stream with their estimated counts."""
    table = new_table(spark, "heavy-keys", HEAVY_KEY_SCHEMA)
    start_heavy_keys(
        stream_table(spark, data_dir, DRINKS), table, new_run(spark, "heavy-keys")
    )
    return table.read()
