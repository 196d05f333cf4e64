"""Writing and reading WARC 1.1 files piece by piece.

A reader gives a record as rows of a chunk table: the record's number, the chunk's
number, the chunk's bytes and the digest of the payload up to there. No payload is ever
held whole, so a record of many gigabytes needs no more memory than a small one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

#: Bytes of payload in a chunk, and of a file read at once.
CHUNK = 1 << 20
VERSION = b"WARC/1.1"


def record_head(fields: dict[str, str], length: int) -> bytes:
    """The header of a record whose block has ``length`` bytes."""
    lines = [VERSION.decode(), *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {length}", "", ""]
    return "\r\n".join(lines).encode()


def http_head(payload_bytes: int) -> bytes:
    """The HTTP header of an HTML page; a revisit record keeps it, so it tells the length of the payload left out."""
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()


def write_record(write: Callable[[bytes], object], fields: dict[str, str], head: bytes, payload: memoryview) -> None:
    """Write a record as a gzip member of its own, a chunk of the payload at a time."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    write(pack.compress(record_head(fields, len(head) + len(payload)) + head))
    for low in range(0, len(payload), CHUNK):
        write(pack.compress(payload[low : low + CHUNK]))
    write(pack.compress(b"\r\n\r\n") + pack.flush())


@dataclass
class Chunk:
    """A piece of a record's payload. ``digest`` and ``bytes_so_far`` cover the payload up to its end."""

    record: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    number: int
    data: bytes
    bytes_so_far: int
    digest: str
    last: bool


class CutFile(ValueError):
    """A file ends inside a record."""


@dataclass
class _Source:
    """The unpacked bytes of a gzip file of many members, or of a plain file, with as little as needed in memory."""

    read: Callable[[int], bytes]
    held: bytearray = field(default_factory=bytearray)
    packed: bytes = b""
    unpack: object = None
    plain: bool | None = None

    def _more(self) -> bool:
        if not self.packed and not (self.unpack and self.unpack.unconsumed_tail):
            self.packed = self.read(CHUNK)
            if not self.packed:
                return False
        if self.plain is None:
            self.plain = self.packed[:2] != b"\x1f\x8b"
        if self.plain:
            self.held += self.packed
            self.packed = b""
            return True
        if self.unpack is None or self.unpack.eof:
            self.unpack = zlib.decompressobj(31)
        self.held += self.unpack.decompress(self.unpack.unconsumed_tail + self.packed, CHUNK)
        self.packed = self.unpack.unused_data if self.unpack.eof else b""
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; empty at the end of the file."""
        while (at := self.held.find(mark)) < 0:
            if not self._more():
                if self.held.strip():
                    raise CutFile
                return b""
        return self.take(at + len(mark))

    def until_within(self, mark: bytes, most: int) -> bytes:
        """Everything up to and with ``mark`` if it is in the next ``most`` bytes, else nothing."""
        while (at := self.held.find(mark, 0, most)) < 0:
            if len(self.held) >= most:
                return b""
            if not self._more():
                raise CutFile
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes, or fewer if a chunk is reached first."""
        while len(self.held) < min(n, CHUNK):
            if not self._more():
                raise CutFile
        n = min(n, max(CHUNK, len(self.held)))
        data = bytes(self.held[:n])
        del self.held[:n]
        return data


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_chunks(read: Callable[[int], bytes]) -> Iterator[Chunk]:
    """The chunks of all records, in order; a record without payload has one empty chunk.

    The payload of an HTTP record is its body, that of any other record its whole block. An HTTP
    record without a blank line in its first megabyte has no header, so all of it is payload. If
    the file ends inside a record, what there is of its payload comes without a ``last`` chunk.
    """
    source, record = _Source(read), 0
    try:
        while head := source.until(b"\r\n\r\n"):
            if not head.lstrip().startswith(b"WARC/"):
                raise ValueError("not a WARC record")
            fields = _fields(head.lstrip())
            yield from _payload(source, record, fields)
            if source.take(4) != b"\r\n\r\n":
                raise ValueError("a record is longer than its header says")
            record += 1
    except CutFile:
        return


def _payload(source: _Source, record: int, fields: dict[str, str]) -> Iterator[Chunk]:
    left, http = int(fields["content-length"]), {}
    if fields.get("content-type", "").startswith("application/http"):
        inner = source.until_within(b"\r\n\r\n", min(left, CHUNK))
        http, left = _fields(inner), left - len(inner)
    seen, so_far, number = hashlib.sha256(), 0, 0
    while left or not number:
        data = source.take(min(left, CHUNK))
        left -= len(data)
        so_far += len(data)
        seen.update(data)
        yield Chunk(record, fields, http, number, data, so_far, seen.copy().hexdigest(), not left)
        number += 1
