import io

import pytest

from brewline.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    extract_payload,
    read_block,
    read_header,
)


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"], ids=["CRLF", "LF"])
def test_payload_starts_after_first_blank_line(line_end):
    body = b"\r\none\r\n\r\ntwo\n\nthree"
    block = line_end.join([b"HTTP/1.1 200 OK", b"Content-Type: text/plain", b"", body])
    stream = io.BytesIO(format_record({"Content-Type": "application/http"}, block))
    header = read_header(stream)
    assert extract_payload(header, b"".join(read_block(stream, header))) == body


@pytest.mark.parametrize(
    "length", [b"", b"-1", b"9" * 5_000], ids=["empty", "negative", "huge"]
)
def test_invalid_content_length_raises_corrupt_archive_error(length):
    # A synthetic, deliberately corrupted header.
    with pytest.raises(CorruptArchiveError):
        read_header(io.BytesIO(b"WARC/1.1\r\nContent-Length: %s\r\n\r\n" % length))
