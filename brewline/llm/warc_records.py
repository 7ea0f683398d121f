"""WARC 1.1 records as bytes, and the files that tasks keep them in."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs

RECORD_END = b"\r\n\r\n"

# Some servers end the lines of an HTTP head without a carriage return.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_CONTENT_LENGTH = re.compile(r"[0-9]{1,20}")

_COPY_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """The bytes aren't a sequence of whole WARC records."""


class RecordHeader(NamedTuple):
    """The start of a record up to its block: as it was written, and by lower-case field name."""

    raw: bytes
    fields: dict[str, str]


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + RECORD_END


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """The next record's head, or ``None`` at the end. Blank lines between records are skipped."""
    while (line := stream.readline(_COPY_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record begins with {line[:20]!r}.")

    raw, fields, name = bytearray(line), {}, None
    while line.strip():
        line = stream.readline(_MAX_HEADER_BYTES - len(raw))
        if not line.endswith(b"\n"):
            raise CorruptArchiveError("A record's head has no end.")
        raw += line
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        elif ":" in text:
            name = text[: text.index(":")].lower()
            fields[name] = text.partition(":")[2].strip()
    if not _CONTENT_LENGTH.fullmatch(fields.get("content-length", "")):
        raise CorruptArchiveError("A record has no valid Content-Length.")
    return RecordHeader(bytes(raw), fields)


def read_block(stream: BinaryIO, head: RecordHeader) -> Iterator[bytes]:
    """The block that follows ``head``, in parts of bounded size."""
    missing = int(head.fields["content-length"])
    while missing:
        if not (part := stream.read(min(missing, _COPY_BYTES))):
            raise CorruptArchiveError("A record is cut off.")
        missing -= len(part)
        yield part


def extract_payload(head: RecordHeader, block: bytes) -> bytes:
    """An HTTP message's body as it was sent, or any other block as a whole."""
    if not head.fields.get("content-type", "").lower().startswith("application/http"):
        return block
    head_end = _HTTP_HEADER_END.search(block)
    return block[head_end.end() :] if head_end else b""


class ArchiveFolder:
    """A folder as a task sees it, on any file system that Arrow supports."""

    def __init__(self, uri: str) -> None:
        self._files, self._root = fs.FileSystem.from_uri(uri)

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file that gets its name only once it is whole, so a task can safely run twice."""
        hidden = f"{self._root}/_{uuid.uuid4().hex}"
        stream = self._files.open_output_stream(
            hidden, compression=None, buffer_size=_COPY_BYTES
        )
        try:
            with stream:
                yield stream
        except Exception:
            self._files.delete_file(hidden)
            raise
        self._files.move(hidden, f"{self._root}/{name}")
