import gzip
import json
import zlib
from datetime import datetime, timezone

import pytest

from brewline.definitions import load_sql_definition
from brewline.llm.corpus import SCHEMAS
from brewline.llm.queries import archived_pages
from brewline.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from brewline.llm.warc_records import format_record
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.samples import prose, sql_rows, with_conflicting_columns, write_corpus

CAPTURE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Synthetic pages: duplicates on both sides of the size threshold, and content that mimics WARC framing.
PAGES = [
    *((n, f"https://example.org/{n}", "é" * 500) for n in (3, 9, 5)),
    *((n, "https://example.org/short", "x" * 999) for n in (10, 11)),
    (12, None, None),
    (13, "", ""),
    (
        14,
        "https://example.org/ü\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1",
    ),
    (-15, "https://example.org/long", prose(400_000, "long")),
]

# Synthetic records as a third-party crawler might write them.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n",
    format_record({"WARC-Type": "resource"}, bytes(range(256)) * 10_000),
    format_record({"WARC-Type": "metadata"}, b""),
]


@pytest.mark.parametrize("pages", [None, PAGES, []], ids=["stored", "odd", "empty"])
def test_query_matches_sql_definition(spark, small_dir, tmp_path, pages):
    data_dir = small_dir if pages is None else write_corpus(tmp_path, {"pages": pages})
    expected = sql_rows(load_sql_definition(archived_pages), data_dir)
    assert_rows_equal(archived_pages(spark, data_dir), expected)


def test_writes_one_record_per_row_in_single_gzip_stream(spark, tmp_path):
    rows = [(page_id, "u", "x" * 1000) for page_id in (1, 2, 2, None)]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, SCHEMAS["pages"])
    ).coalesce(1)
    [(name, record_count)] = write_archives(
        pages_df, str(tmp_path), CAPTURE_TIME
    ).collect()

    decompressor = zlib.decompressobj(wbits=31)
    content = decompressor.decompress((tmp_path / name).read_bytes())
    assert decompressor.eof and not decompressor.unused_data
    assert (
        record_count,
        content.count(b"Type: response"),
        content.count(b"Type: revisit"),
    ) == (4, 2, 2)
    assert content.count(b"x" * 1000) == 2
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path), CAPTURE_TIME)


def test_normalise_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    source = tmp_path / "as written"
    target = tmp_path / "seekable 100%"
    source.mkdir()
    warc_bytes = b"".join(THIRD_PARTY_RECORDS)
    files = {
        "one stream.warc.gz": gzip.compress(warc_bytes),
        "cut-anywhere.warc.gz": gzip.compress(warc_bytes[:100])
        + gzip.compress(warc_bytes[100:]),
    }
    for name, data in files.items():
        (source / name).write_bytes(data)
    report_df = normalise_archives(spark, str(source), str(target))
    assert_rows_equal(report_df, [(name, 3, None) for name in files])

    for name in files:
        data = (target / name).read_bytes()
        index = [
            json.loads(line)
            for line in (target / f"{name}.idx").read_text().splitlines()
        ]
        members = [data[entry["offset"] :][: entry["length"]] for entry in index]
        assert b"".join(members) == data
        assert [gzip.decompress(member) for member in members] == THIRD_PARTY_RECORDS

    warcinfo_index_df = read_index(spark, str(target)).filter(
        "record_type = 'warcinfo'"
    )
    records = read_records(warcinfo_index_df, str(target)).collect()
    assert [(row.fields["note"], row.payload) for row in records] == [
        ("one two", b"hi")
    ] * 2


def test_corrupt_archive_is_reported_and_leaves_no_partial_output(spark, tmp_path):
    warc_bytes = b"".join(THIRD_PARTY_RECORDS)
    # Deliberately corrupted files.
    corrupt_files = {
        "not-gzip": warc_bytes,
        "stream-cut": gzip.compress(warc_bytes)[:-20],
        "record-cut": gzip.compress(warc_bytes[:5000]),
        "no-length": gzip.compress(b"WARC/1.1\r\n\r\n"),
        "not-warc": gzip.compress(b"<html>"),
    }
    (tmp_path / "in").mkdir()
    for name, data in (corrupt_files | {"sound": gzip.compress(warc_bytes)}).items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(data)
    report = normalise_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).collect()
    assert {row.archive.split(".")[0] for row in report if row.error} == set(
        corrupt_files
    )
    output_files = {file.name for file in (tmp_path / "out").iterdir()}
    assert output_files == {"sound.warc.gz", "sound.warc.gz.idx"}
