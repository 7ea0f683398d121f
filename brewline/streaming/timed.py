"""Run the router and joiner as one service that publishes on a processing-time trigger."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from brewline.conventions import JOINED_TOPIC, TOTAL_TOPICS
from brewline.operators.keyed import union_all
from brewline.sources.dataset import INPUT_RECORDS
from brewline.sources.topics import FolderTopics, Topics, new_topics
from brewline.streaming.joiner import Joiner
from brewline.streaming.replay import replay, stored_topics
from brewline.streaming.router import start_router
from brewline.streaming.runner import Run, new_run, stop_all


def start_service(topics: Topics, run: Run) -> list[StreamingQuery]:
    """Start the router and joiner jobs.

    On each trigger of ``run``, every total and product updated since the previous trigger is
    published once, with all intermediate updates merged.
    """
    router_queries = start_router(topics, run.part("router"))
    try:
        return router_queries + Joiner(topics, run.part("joiner")).start()
    except BaseException:
        stop_all(router_queries)
        raise


def stream_timed_updates(
    spark: SparkSession,
    data_dir: str,
    interval: timedelta = timedelta(seconds=1),
    num_batches: int = 3,
) -> DataFrame:
    """Replay the stored topics through the running service and return every published update.

    Records are replayed in event-time order in ``num_batches`` batches, each sent once the previous
    one is published. These few batches span months of data, so the trigger ``interval`` is also
    shorter than in production. ``tick`` is the 1-based commit number within an update's topic.
    """
    topics = new_topics(spark, "service")
    queries = start_service(topics, new_run(spark, "service", interval))

    def await_publication() -> None:
        for query in queries:
            query.processAllAvailable()

    try:
        inputs = stored_topics(spark, data_dir, *INPUT_RECORDS)
        replay(inputs, topics, await_publication, by_time=True, parts=num_batches)
    finally:
        stop_all(queries)
    updates_df = union_all(
        _read_with_ticks(topics, name) for name in (*TOTAL_TOPICS, JOINED_TOPIC)
    )
    return updates_df.select("tick", "topic", "rec_key", "payload")


def _read_with_ticks(topics: FolderTopics, topic_name: str) -> DataFrame:
    table = topics.table(topic_name)
    commit_groups = [[commit] for commit in table.commits()] or [[]]
    return union_all(
        table.read_commits(commits).withColumns(
            {"tick": lit(tick), "topic": lit(topic_name)}
        )
        for tick, commits in enumerate(commit_groups, start=1)
    )
