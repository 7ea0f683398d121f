"""Ingest CSV files into the product table as they arrive in a folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brewline.plans.ingest.load import validated, with_new_ids
from brewline.sources.delivery import number_lines, watch_delivery
from brewline.sources.tables import Table
from brewline.streaming.runner import Run


def start_csv_watch(
    folder: str,
    table: Table,
    quarantine: Table,
    run: Run,
    multi_line: str | None = None,
) -> list[StreamingQuery]:
    """Append the valid lines of each new file under ``folder`` once, continuing the ID sequence.

    Files are processed in order of timestamp, then name. Each file must appear atomically, for
    example by being renamed into the folder.
    """

    def append_batch(raw_lines: DataFrame, tag: str) -> None:
        with validated(
            number_lines(raw_lines, by_arrival=True), quarantine, tag=tag
        ) as valid_df:
            table.append(with_new_ids(valid_df, after=table.read(before=tag)), tag)

    line_stream = watch_delivery(table.spark, folder, multi_line)
    return run.catch_up(run.each_batch("files", line_stream, append_batch))
