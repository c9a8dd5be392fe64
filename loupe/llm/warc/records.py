"""Find and parse the records in one byte range of an archive, either uncompressed or gzipped per record."""

import re
import zlib
from typing import NamedTuple

from pyarrow import fs

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(r"WARC/1\.\d")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 1 << 12
_GZIP_WBITS = 31


class Record(NamedTuple):
    """A parsed record: headers keyed by lowercase name, the content block if requested, and the next record's offset."""

    headers: dict[str, str]
    block: bytes | None
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP headers. Transfer and content encodings are not decoded."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class ArchiveRange:
    """Buffers bytes ``start`` to ``end`` of an archive. Records that extend past the buffer are read on demand."""

    def __init__(self, path: str, start: int, end: int):
        self._file = _open_input_file(path)
        self._start, self._end = start, end
        self._gzipped = self._file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._buffer = self._file.read_at(end - start + _READ_BYTES, start)

    def close(self) -> None:
        """Close the underlying file."""
        self._file.close()

    def candidates(self) -> list[tuple[int, int]]:
        """Return ``(offset, successor)`` for every parseable record, including false positives inside payloads."""
        magic = re.escape(_GZIP_MAGIC if self._gzipped else _PLAIN_MAGIC)
        offsets = (
            self._start + match.start() for match in re.finditer(magic, self._buffer)
        )
        records = (
            (offset, self.record_at(offset, with_block=False))
            for offset in offsets
            if offset < self._end
        )
        return [(offset, record.successor) for offset, record in records if record]

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Parse the record at ``offset``, or return None if no well-formed record starts there."""
        if not self._gzipped:
            return _parse_record(self._read, offset, with_block)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof and (chunk := self._read(offset, _READ_BYTES)):
            offset += len(chunk)
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
        content = b"".join(parts)
        record = _parse_record(
            lambda start, size: content[start : start + size], 0, with_block
        )
        is_complete = decompressor.eof and record and record.successor == len(content)
        return (
            record._replace(successor=offset - len(decompressor.unused_data))
            if is_complete
            else None
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size <= self._start + len(self._buffer):
            return self._buffer[offset - self._start : offset - self._start + size]
        return self._file.read_at(size, offset) if offset < self._file.size() else b""


def _parse_record(read, offset: int, with_block: bool) -> Record | None:
    read_size = _READ_BYTES
    while _BLANK_LINE not in (raw_header := read(offset, read_size)):
        if len(raw_header) < read_size or read_size >= _MAX_HEADER_BYTES:
            return None
        read_size *= 16
    raw_header = raw_header[: raw_header.index(_BLANK_LINE)]
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not (
        _VERSION_PATTERN.fullmatch(version)
        and _CONTENT_LENGTH_PATTERN.fullmatch(headers.get("content-length", ""))
    ):
        return None
    start = offset + len(raw_header) + len(_BLANK_LINE)
    length = int(headers["content-length"])
    if read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    return Record(
        headers,
        read(start, length) if with_block else None,
        start + length + len(_BLANK_LINE),
    )


def _open_input_file(uri: str):
    """Open a file for random access, given its URI as listed by Spark."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem.open_input_file(path)
