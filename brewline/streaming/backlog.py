"""Process the backlog of folder-backed topics in order, in size-bounded steps.

Spark can limit a micro-batch of files by size, but that can split a commit, whose files are
unordered. Jobs that depend on arrival order are therefore given a few whole commits at a time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql.streaming import StreamingQuery

from brewline.sources.folders import Folder
from brewline.sources.topics import FolderTopics, Topics, default_batch_bytes
from brewline.streaming.runner import Run

Job = Callable[[Topics, Run], list[StreamingQuery]]


def start_with_catch_up(
    job: Job, topics: Topics, names: Sequence[str], run: Run
) -> list[StreamingQuery]:
    """Run ``job`` over the backlog of the topics in ``names`` in commit order, then start it.

    The checkpoint also stores the job's starting commit, so if a topic is rewritten later (for
    example, by retention), the remaining records aren't reprocessed as new. Broker sources limit
    their own batch sizes.
    """
    if not isinstance(topics, FolderTopics):
        return job(topics, run)
    checkpoint = Folder(topics.spark, run.checkpoint)
    if (first_commits := checkpoint.noted("_first-commits")) is None:
        first_commits = {name: topics.table(name).first_live() for name in names}
        checkpoint.note("_first-commits", first_commits)

    def limit_topics(last_commits: Mapping[str, int]) -> FolderTopics:
        return replace(
            topics,
            followed={
                name: (first_commits[name], last_commits.get(name)) for name in names
            },
        )

    processed = checkpoint.noted("_last-commits") or {
        name: first - 1 for name, first in first_commits.items()
    }
    for last_commits in _iter_catch_up_steps(topics, processed):
        job(limit_topics(last_commits), replace(run, every=None))
        checkpoint.note("_last-commits", last_commits)
    return job(limit_topics({}), run)


def _iter_catch_up_steps(
    topics: FolderTopics, processed: Mapping[str, int]
) -> Iterator[dict[str, int]]:
    """Yield the last commit number per topic for every catch-up step except the final one."""
    pending = [
        (Folder(topics.spark, commit.path).modified(), commit, name)
        for name, last in processed.items()
        for commit in topics.table(name).history()
        if commit.number > last
    ]
    max_bytes = topics.batch_bytes or default_batch_bytes(topics.spark)
    last_commits, step_bytes = dict(processed), 0
    for _, commit, name in sorted(pending):
        size = Folder(topics.spark, commit.path).size()
        if step_bytes and step_bytes + size > max_bytes:
            yield dict(last_commits)
            step_bytes = 0
        last_commits[name], step_bytes = (
            max(last_commits[name], commit.number),
            step_bytes + size,
        )
