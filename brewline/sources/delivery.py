"""Readers that load a delivery (a directory of CSV files) as numbered raw lines.

The raw text, file name and line number are preserved so that rejected lines can be reported to the
supplier. Lines end with LF, CRLF or CR, and large files are split across tasks. If quoted fields
may contain line breaks, set ``multi_line`` to the files' line separator; a "line" is then a whole
CSV record.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    instr,
    lit,
    replace,
    substr,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from brewline.operators.runs import count_runs, with_place, with_run_values
from brewline.schemas import PRODUCT_FIELDS
from brewline.session import pin_partitions
from brewline.sources.folders import ANY_FILE_AGE, Folder
from brewline.sources.quoted_csv import csv_record, read_quoted
from brewline.sources.topics import default_batch_bytes


def read_delivery(
    spark: SparkSession,
    input_dir: str,
    by_arrival: bool = False,
    multi_line: str | None = None,
) -> DataFrame:
    """Read the lines of all files under ``input_dir`` and number them with ``number_lines``."""
    return number_lines(
        pin_partitions(_read_raw_lines(spark, spark.read, input_dir, multi_line)),
        by_arrival,
    )


def watch_delivery(
    spark: SparkSession, input_dir: str, multi_line: str | None = None
) -> DataFrame:
    """Stream lines from files arriving under ``input_dir``. Pass each batch to ``number_lines``."""
    reader = spark.readStream.options(
        maxFileAge=ANY_FILE_AGE, maxBytesPerTrigger=default_batch_bytes(spark)
    )
    return _read_raw_lines(spark, reader, input_dir, multi_line)


def number_lines(raw_lines: DataFrame, by_arrival: bool) -> DataFrame:
    """Assign each line a global ``line_id`` and a ``line_no`` within its file.

    Ids are sequential across files, ordered by file name, or by modification time if
    ``by_arrival`` is set. This pass only counts the lines in each input split; no lines are copied
    or shuffled. The ``split`` column holds the id of the first line in the same split.
    """
    lines = with_place(raw_lines)
    splits = count_runs(
        lines, *["arrived"] * by_arrival, "file_name", "first_byte", "split_key"
    )
    splits["split"] = splits["earlier"] + 1
    splits["earlier_files"] = splits.groupby("file_name")["earlier"].transform("min")
    line_id = col("split") + col("place") - col("first")
    return with_run_values(
        lines, splits, "split_key", ["split", "first", "earlier_files"]
    ).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - col("earlier_files")).alias("line_no"),
        "line_text",
        "split",
    )


def _read_raw_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    input_dir: str,
    multi_line: str | None,
) -> DataFrame:
    reader = reader.options(recursiveFileLookup=True)
    if multi_line:
        rows = read_quoted(reader, input_dir, PRODUCT_FIELDS, multi_line)
        malformed_text = btrim("malformed", lit("\r\n"))
        line_text = coalesce(
            malformed_text, csv_record([col(name) for name in PRODUCT_FIELDS])
        )
    else:
        rows = reader.text(input_dir)
        line_text = col("value")
    file_path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    return rows.select(
        line_text.alias("line_text"),
        _relative_file_name(Folder(spark, input_dir), file_path).alias("file_name"),
        unix_millis("_metadata.file_modification_time").alias("arrived"),
        block_start.alias("first_byte"),
        xxhash64(file_path, block_start).alias("split_key"),
    )


def _relative_file_name(base_dir: Folder, file_path: Column) -> Column:
    prefix = urlsplit(base_dir.uri()).path + "/"
    relative_path = substr(file_path, instr(file_path, prefix) + len(prefix))
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return when(relative_path.contains("%"), decoded_path).otherwise(relative_path)
