"""Memory-efficient random access to gzip members of any size."""

import zlib
from collections.abc import Iterator

import pyarrow as pa

PAGE_BYTES = 8 * 1024 * 1024

_INITIAL_READ_BYTES = 4096
_MAX_READ_BYTES = 1024 * 1024
# A failed decompression step returns no output, so small steps recover most of a corrupt member.
_STEP_BYTES = 4096


class GzipMemberReader:
    """File-like reader for the decompressed content of the gzip member at a given offset.

    An initial pass validates the member and checkpoints the decompressor at the start of each
    page, so pages can be decompressed independently. At most two pages are cached. `end` is the
    offset just past the member. If the member is corrupt or truncated, `damage` describes the
    error and only the content decompressed before it is available.
    """

    def __init__(self, file: "Readable", offset: int):
        self.depth = file.depth + 1 if isinstance(file, GzipMemberReader) else 1
        self.end, self.damage = offset, None
        self._file, self._states, self._size = file, [], 0
        decompressor = zlib.decompressobj(wbits=31)
        while not (decompressor.eof or self.damage):
            self._states.append((decompressor.copy(), self.end))
            page, self.end, self.damage = _inflate(
                file, decompressor, self.end, PAGE_BYTES
            )
            self._size += len(page)
        self._held = {len(self._states) - 1: page}

    def size(self) -> int:
        """Return the decompressed size in bytes."""
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        """Read `length` decompressed bytes starting at `offset`, or fewer at end of content."""
        parts, stop = [], min(offset + length, self._size)
        while offset < stop:
            page_index, start = divmod(offset, PAGE_BYTES)
            parts.append(self._page(page_index)[start : start + stop - offset])
            offset += len(parts[-1])
        return b"".join(parts)

    def source_of(self, offset: int) -> int:
        """Return the file offset of the last byte needed to decompress content before `offset`."""
        page_index, length = divmod(offset, PAGE_BYTES)
        decompressor, start = self._states[page_index]
        return (
            _inflate(self._file, decompressor.copy(), start, length)[1]
            if length
            else start
        ) - 1

    def _page(self, page_index: int) -> bytes:
        if page_index not in self._held:
            decompressor, start = self._states[page_index]
            page, _, _ = _inflate(self._file, decompressor.copy(), start, PAGE_BYTES)
            self._held = dict([self._held.popitem(), (page_index, page)])
        return self._held[page_index]


Readable = pa.NativeFile | GzipMemberReader


def read_chunks(file: Readable, offset: int) -> Iterator[bytes]:
    """Yield chunks of the file from `offset`. Reads start small because most records are small."""
    chunk_size = _INITIAL_READ_BYTES
    file_size = file.size()
    while offset < file_size:
        yield file.read_at(min(chunk_size, file_size - offset), offset)
        offset = offset + chunk_size
        chunk_size = min(2 * chunk_size, _MAX_READ_BYTES)


def _inflate(
    file: Readable, decompressor, offset: int, most: int
) -> tuple[bytes, int, str | None]:
    """Return up to `most` more decompressed bytes, the new file offset and any error message."""
    content = bytearray()
    for chunk in read_chunks(file, offset):
        for compressed in (
            chunk[start : start + _STEP_BYTES]
            for start in range(0, len(chunk), _STEP_BYTES)
        ):
            try:
                content += decompressor.decompress(compressed, most - len(content))
            except zlib.error:
                return bytes(content), offset, "corrupt gzip member"
            offset += len(compressed) - len(
                decompressor.unused_data or decompressor.unconsumed_tail
            )
            if decompressor.eof or len(content) == most:
                return bytes(content), offset, None
    return bytes(content), offset, "truncated gzip member"
