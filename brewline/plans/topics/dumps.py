"""Lossless export and restore of topics as CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    struct,
    to_csv,
    when,
)

from brewline.functions.numbers import parse_long
from brewline.operators.keyed import union_tagged
from brewline.schemas import RECORD_FIELDS
from brewline.session import cached, work_folder
from brewline.sources.dataset import DRINKS, NUTRITION, PRODUCT_RECORDS, read_table
from brewline.sources.folders import Folder
from brewline.sources.quoted_csv import LINE_ENDS, csv_record, read_quoted
from brewline.sources.tables import Table, new_table
from brewline.sources.topics import Topics, new_topics, row_index_in_partition

MALFORMED_SCHEMA = "file_name string, reason string, record_text string"

_MANIFEST = "_manifest"
_TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


class IncompleteDump(ValueError):
    """Raised when a dump's manifest is missing or doesn't match its valid record counts."""


def dump_records(records: DataFrame, dump_dir: str, line_end: str = "LF") -> None:
    """Write ``records`` to a new directory as CSV with headers, plus a manifest of record counts.

    Spark's CSV writer is avoided because it converts embedded newlines to the file's line ending.
    """
    formatted_time = to_csv(struct("rec_time"), _TIME_FORMAT)
    fields = [
        formatted_time if name == "rec_time" else col(name).cast("string")
        for name in RECORD_FIELDS
    ]
    header = when(
        row_index_in_partition() == 0, ",".join(RECORD_FIELDS) + LINE_ENDS[line_end]
    )
    lines = records.select(concat_ws("", header, csv_record(fields)))
    lines.write.option("maxRecordsPerFile", 0).text(
        dump_dir, lineSep=LINE_ENDS[line_end]
    )
    manifest = {
        "line_end": line_end,
        "records": dict(records.groupBy("topic").count().collect()),
    }
    Folder(records.sparkSession, dump_dir).note(_MANIFEST, manifest)


def restore_records(dump_dir: str, topics: Topics, quarantine: Table) -> Sequence[str]:
    """Restore a dump into empty ``topics`` and return the restored topic names.

    Malformed records go to ``quarantine``. Nothing is restored unless counts match the manifest.
    """
    if (manifest := Folder(topics.spark, dump_dir).noted(_MANIFEST)) is None:
        raise IncompleteDump(f"{dump_dir} holds no finished dump.")
    topic_names = list(manifest["records"])
    if topic_names and not topics.read(*topic_names).isEmpty():
        raise ValueError(
            "Records keep their offsets, so they need topics that are still empty."
        )

    reader = topics.spark.read.option("header", True)
    raw_records = read_quoted(reader, dump_dir, RECORD_FIELDS, manifest["line_end"])
    with cached(_parse_and_validate(raw_records)) as parsed:
        malformed = parsed.dropna(subset="reason")
        quarantine.append(malformed.select("file_name", "reason", "record_text"))
        valid = parsed.filter(isnull("reason")).select(*RECORD_FIELDS)
        if (counts := dict(valid.groupBy("topic").count().collect())) != manifest[
            "records"
        ]:
            raise IncompleteDump(
                f"{dump_dir} holds {counts} instead of {manifest['records']}."
            )
        topics.forward(valid)
    return topic_names


def _parse_and_validate(raw_records: DataFrame) -> DataFrame:
    offset = parse_long(col("rec_offset"))
    event_time = _parse_time(col("rec_time"))
    reason = (
        when(isnotnull("malformed"), "wrong_field_count")
        .when(offset.isNull(), "bad_offset")
        .when(isnull("topic"), "no_topic")
        .when(event_time.isNull(), "bad_time")
    )
    record_text = coalesce(
        "malformed", csv_record([col(name) for name in RECORD_FIELDS])
    )
    return raw_records.select(
        offset.alias("rec_offset"),
        "topic",
        "rec_key",
        "payload",
        event_time.alias("rec_time"),
        col("_metadata.file_name"),
        reason.alias("reason"),
        when(reason.isNotNull(), record_text).alias("record_text"),
    )


def _parse_time(text: Column) -> Column:
    return when(text.endswith("Z"), text.try_cast("timestamp"))


def dump_and_restore_topics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the input topics through CSV dumps, using a different line ending for each."""
    quarantine = new_table(spark, "malformed-records", MALFORMED_SCHEMA)
    restored = {}
    for name, line_end in {
        PRODUCT_RECORDS: "LF",
        DRINKS: "CRLF",
        NUTRITION: "CR",
    }.items():
        dump_dir = work_folder(spark, "dump")
        topics = new_topics(spark, "restored")
        dump_records(read_table(spark, data_dir, name), dump_dir, line_end)
        restored[name] = topics.read(*restore_records(dump_dir, topics, quarantine))
    return union_tagged(restored, "source_table").select("source_table", *RECORD_FIELDS)
