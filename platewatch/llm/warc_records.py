"""Read and write WARC (ISO 28500) records, uncompressed or with one gzip member per record."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]

_RECORD_END = b"\r\n\r\n"
# Gzip header with the extra field `sl`, which holds the member's compressed and uncompressed sizes.
_GZIP_START = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_GZIP_OVERHEAD = len(_GZIP_START) + 16
_READ_AHEAD = 1024


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member that readers can seek past, omitting null headers."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    warc_header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    record = warc_header.encode() + block + _RECORD_END
    compressed = zlib.compress(record, level=3, wbits=-15)
    sizes = struct.pack("<II", len(compressed) + _GZIP_OVERHEAD, len(record))
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    return b"".join([_GZIP_START, sizes, compressed, trailer])


def scan_records(file: BinaryIO) -> Iterator[tuple[int, Headers, Callable[[], bytes]]]:
    """Yield each record's offset, headers, and a function that lazily reads its content block.

    A block that is not read before advancing to the next record is skipped with a seek. Only gzip
    members that do not declare their size have to be decompressed to find their end.
    """
    offset, file_size = 0, file.seek(0, io.SEEK_END)
    while offset < file_size:
        record = _Record(file, offset)
        yield offset, record.headers, record.block
        offset = record.end()
    if offset > file_size:
        raise ValueError("The last record is cut short")


def read_headers(stream: BinaryIO) -> tuple[str, Headers]:
    """Return the first line and the headers keyed by lowercase name, joining repeated fields."""
    first_line = stream.readline().decode(errors="replace").strip()
    headers = {}
    name = None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return first_line, headers


class _Record:
    def __init__(self, file: BinaryIO, offset: int):
        file.seek(offset)
        prefix = file.read(len(_GZIP_START) + 4)
        file.seek(offset)
        self._member = _GzipMember(file) if prefix[:2] == _GZIP_START[:2] else None
        self._stream = (
            io.BufferedReader(self._member, _READ_AHEAD) if self._member else file
        )
        version, self.headers = read_headers(self._stream)
        if not (
            version.startswith("WARC/")
            and self.headers.get("content-length", "").isdigit()
        ):
            raise ValueError(f"No record starts at byte {offset}")
        self._length = int(self.headers["content-length"]) + len(_RECORD_END)
        self._end = None
        if not self._member:
            self._end = file.tell() + self._length
        elif prefix[3] & 4 and prefix[12:16] == _GZIP_START[12:]:
            self._end = offset + max(
                _GZIP_OVERHEAD, int.from_bytes(prefix[16:], "little")
            )

    def block(self) -> bytes:
        data = self._stream.read(self._length)
        if len(data) < self._length or not data.endswith(_RECORD_END):
            raise ValueError("A record is not as long as it says")
        if self._member:
            if self._stream.read().strip():
                raise ValueError("A gzip member holds more than one record")
            self._end = self._member.end()
        return data[: -len(_RECORD_END)]

    def end(self) -> int:
        if self._end is None:
            self.block()
        return self._end


class _GzipMember(io.RawIOBase):
    """A stream that incrementally decompresses a single gzip member as it is read."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            read_size = max(len(buffer), _READ_AHEAD)
            compressed = self._inflater.unconsumed_tail or self._file.read(read_size)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed:
                raise ValueError("The last record is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def end(self) -> int:
        return self._file.tell() - len(self._inflater.unused_data)
