"""Write pages to WARC files, normalise archives for random access, and read their records.

An archive compressed as a single gzip stream is compact, but must be read sequentially by one task.
Normalising decompresses it once and rewrites each record as a separate gzip member, with a sidecar
index of member offsets. Records can then be fetched individually, and multiple tasks can read a
file in parallel. The result is still a standard ``.warc.gz`` file.
"""

import gzip
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    make_valid_utf8,
    sha1,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from brewline.llm.batches import split_batches_by_size
from brewline.llm.corpus import null_to_empty
from brewline.llm.warc_records import (
    RECORD_END,
    ArchiveFolder,
    CorruptArchiveError,
    format_record,
    extract_payload,
    read_block,
    read_header,
)
from brewline.operators.keyed import join_lookup
from brewline.session import materialize, shuffle_partitions
from brewline.sources.folders import Folder

INDEX_SUFFIX = ".idx"

_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, "
    "record_id string, record_type string, target_uri string"
)
_WRITE_RESULT_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_NORMALISE_RESULT_SCHEMA = _WRITE_RESULT_SCHEMA.append(pa.field("error", pa.string()))
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

# Constants from the WARC 1.1 standard, and the HTTP header template for stored pages.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_READ_RANGE_BYTES = 32 << 20
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    level: int = 1,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows to a new folder, one gzip stream per WARC file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the maximum
    ID becomes a response record, and the others become revisit records that refer to it. Every row
    produces a record, and all rows sharing that maximum ID are responses.

    Null HTML becomes an empty payload, a missing URL defaults to ``urn:page:<id>``, and the
    ``Page-ID`` field is omitted for null IDs. Payloads are not truncated, other columns are
    ignored, and empty input writes no files.

    Returns each written ``archive`` and its number of ``records``.
    """
    uri = _create_folder(pages.sparkSession, folder)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches_by_size(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
        with (
            ArchiveFolder(uri).create(name) as file,
            gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
        ):
            for record_count, page in enumerate(chain([first_row], rows), start=1):
                stream.write(_format_page_record(date, **page))
        yield pa.record_batch([[name], [record_count]], _WRITE_RESULT_SCHEMA)

    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    # The lookup holds only duplicate digests, so pages are shuffled only if there are many of them.
    duplicate_digests = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    pages_to_write = join_lookup(hashed_pages, duplicate_digests, ["digest"])
    return materialize(
        pages_to_write.mapInArrow(
            write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite and index each ``.warc.gz`` file in ``source`` into the new folder ``target``.

    Record bytes and order are preserved. Records are streamed, so files and records can be any
    size, and input files may already have multiple gzip members. The index has one JSON line per
    record. Returns each ``archive`` with its number of ``records``, or with an ``error`` if it is
    corrupt. No output is written for corrupt archives.
    """
    source_uri = Folder(spark, source).uri()
    target_uri = _create_folder(spark, target)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folders = ArchiveFolder(source_uri), ArchiveFolder(target_uri)
        for name in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            try:
                result = {"records": _normalise_archive(*folders, name, level)}
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                result = {"error": str(error)}
            yield pa.RecordBatch.from_pylist(
                [{"archive": name, **result}], _NORMALISE_RESULT_SCHEMA
            )

    files = spark.read.format("binaryFile").load(source, pathGlobFilter="*.warc.gz")
    names = files.select(substring_index("path", "/", -1).alias("archive"))
    return materialize(
        names.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISE_RESULT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location, ID, type and URI of each record in the normalised archives."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by ``read_index`` rows, reading only their byte ranges.

    Returns ``archive``, ``offset``, ``fields`` (keyed by lowercase name) and ``payload``.
    """
    uri = Folder(index.sparkSession, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for record in _fetch_records(ArchiveFolder(uri), entries):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + sum(
                map(len, record["fields"].values())
            )
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    # Index entries are far smaller than their records, so Spark must not size partitions by them.
    range_id = floor(col("offset") / _READ_RANGE_BYTES)
    return (
        index.select("archive", "offset", "length")
        .repartition(shuffle_partitions(index.sparkSession), "archive", range_id)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _create_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} isn't empty.")
    folder.create()
    return folder.uri()


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    response_id: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{record_page_id}:{digest}').urn}>"

    is_revisit = response_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": _HTTP_RESPONSE,
    }
    if page_id is not None:
        fields["Page-ID"] = quote(str(page_id))
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(response_id),
        }
    return format_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _normalise_archive(
    source: ArchiveFolder, target: ArchiveFolder, name: str, level: int
) -> int:
    record_count = offset = 0
    # Close the index last so that it never becomes visible before its archive.
    with (
        source.open(name) as file,
        target.create(name + INDEX_SUFFIX) as index,
        target.create(name) as archive,
    ):
        stream = gzip.GzipFile(fileobj=file, mode="rb")
        while header := read_header(stream):
            compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
            chunks = chain([header.raw], read_block(stream, header), [RECORD_END])
            length = sum(archive.write(compressor.compress(chunk)) for chunk in chunks)
            length += archive.write(compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "length": length,
                "record_id": header.fields.get("warc-record-id"),
                "record_type": header.fields.get("warc-type"),
                "target_uri": header.fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            record_count, offset = record_count + 1, offset + length
    return record_count


def _fetch_records(folder: ArchiveFolder, entries: Iterator[dict]) -> Iterator[dict]:
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with folder.open(name) as file:
            for entry in archive_entries:
                member = file.read_at(entry["length"], entry["offset"])
                stream = io.BytesIO(zlib.decompress(member, _GZIP_FRAMING))
                header = read_header(stream)
                payload = extract_payload(header, b"".join(read_block(stream, header)))
                yield entry | {"fields": header.fields, "payload": payload}
