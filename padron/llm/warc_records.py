"""Serialize and parse WARC records (ISO 28500), recovering valid records from corrupt files."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from padron.llm.gzip_members import GzipMemberReader, Readable, read_chunks

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_FIELD = re.compile(r"([!-9;-~]+):(.*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}

# Archives are occasionally compressed twice. Limit nesting so a gzip quine cannot recurse forever.
_MAX_MEMBER_DEPTH = 4


class Record(NamedTuple):
    """A validated record with lowercase field names."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range containing no valid record, with its first validation error."""

    offset: int
    length: int
    damage: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record with the non-null `fields`, adding its content length and block digest."""
    fields = fields | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in the WARC `sha1:<base32>` format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def scan_records(
    file: Readable, max_record_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield the valid records in a file of plain records or gzip members, and any gaps.

    After a validation error, scanning resumes at the next byte so that an incorrect length cannot
    skip valid records. Entries inside a gzip member report the member's offset and length. A member
    can be any size, e.g. when a whole archive was compressed at once. If such a member is corrupt,
    it is read through its last valid record and the remainder is a gap. `start` and `stop` restrict
    the scan to the range between two results of `find_next_boundary`.
    """
    offset = start
    stop = file.size() if stop is None else stop
    gap = None
    while offset < stop:
        try:
            entries, end = _read_at(file, offset, max_record_bytes)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_start(file, offset + 1)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap._replace(length=stop - gap.offset)


def find_next_boundary(
    file: Readable, max_record_bytes: int, start: int, min_offset: int
) -> int:
    """Scan from `start` for the first valid member or record at or after `min_offset`.

    Returns its offset, or the file size if there is none. No record or gap in that scan spans the
    boundary.
    """
    offset, size = start, file.size()
    while offset < size:
        try:
            _, end = _read_at(file, offset, max_record_bytes)
        except _CorruptRecordError:
            offset = _find_next_start(file, offset + 1)
            continue
        if offset >= min_offset:
            break
        offset = end
    return offset


def _read_at(file: Readable, offset: int, largest: int) -> tuple[Iterable, int]:
    is_member = file.read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC
    return (_read_member if is_member else _read_record)(file, offset, largest)


def _read_member(file: Readable, offset: int, largest: int) -> tuple[Iterator, int]:
    member = GzipMemberReader(file, offset)
    if member.depth > _MAX_MEMBER_DEPTH:
        raise _CorruptRecordError("gzip members nested too deeply")
    stop, end = member.size(), member.end
    if member.damage:
        stop = _end_of_last_record(member, largest)
        end = member.source_of(stop - 1)
    entries = scan_records(member, largest, stop=stop)
    return (
        entry._replace(offset=offset, length=end - offset) for entry in entries
    ), end


def _end_of_last_record(member: GzipMemberReader, largest: int) -> int:
    """Return the end offset of the last valid record in a corrupt gzip member.

    Recovery requires multiple records, the first of which must be valid and have a block digest.
    """
    try:
        [first], end = _read_record(member, 0, largest)
    except _CorruptRecordError as error:
        raise _CorruptRecordError(member.damage) from error
    has_second = _VERSION_LINE.match(member.read_at(_MAX_START_MARKER_BYTES, end))
    if not has_second or "warc-block-digest" not in first.fields:
        raise _CorruptRecordError(member.damage)
    remaining = (
        entry
        for entry in scan_records(member, largest, end)
        if isinstance(entry, Record)
    )
    return max((record.offset + record.length for record in remaining), default=end)


def _read_record(file: Readable, offset: int, largest: int) -> tuple[list[Record], int]:
    header = _read_header(file, offset, largest)
    fields = _parse_fields(header)
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("unreadable length")
    start = offset + len(header) + len(_BLANK_LINE)
    length = int(fields["content-length"])
    end = start + length + len(_BLANK_LINE)
    if end > file.size():
        raise _CorruptRecordError("truncated record")
    if file.read_at(len(_BLANK_LINE), start + length) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    if length > largest:
        raise _CorruptRecordError("oversized record")
    block = file.read_at(length, start)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return [Record(offset, end - offset, fields, block)], end


def _read_header(file: Readable, offset: int, largest: int) -> bytes:
    header = bytearray()
    for chunk in read_chunks(file, offset):
        search_start = max(len(header) - len(_BLANK_LINE), 0)
        header += chunk
        if not _VERSION_LINE.match(header):
            raise _CorruptRecordError("no version line")
        if (end := header.find(_BLANK_LINE, search_start)) >= 0:
            return bytes(header[:end])
        if len(header) > largest:
            break
    raise _CorruptRecordError("truncated header")


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    fields = {}
    for line in unfolded.split("\r\n")[1:]:
        if not (field := _FIELD.fullmatch(line)):
            raise _CorruptRecordError("malformed field")
        name, value = field[1].lower(), field[2].strip()
        if (
            name in fields and name in _REQUIRED_FIELDS
        ):  # A truncated header merges with the next.
            raise _CorruptRecordError("repeated field")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("missing field")
    return fields


def _digest_matches(expected: str, block: bytes) -> bool:
    """Verify a base32 or hex digest. Digests with unsupported algorithms are assumed valid."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32 = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") in (base32, digest.hex())


def _find_next_start(file: Readable, offset: int) -> int:
    """Return the offset of the next candidate gzip member or version line, else the file size."""
    overlap = b""
    for chunk in read_chunks(file, offset):
        if match := _RECORD_START.search(overlap + chunk):
            return offset - len(overlap) + match.start()
        offset = offset + len(chunk)
        overlap = chunk[-_MAX_START_MARKER_BYTES:]
    return offset
