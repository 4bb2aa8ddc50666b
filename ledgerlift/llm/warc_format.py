"""Serialise WARC 1.1 records and recover intact records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_DOUBLE_CRLF = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_PATTERN.pattern)
# A second version line means the header was truncated and the next record has started.
_HEADER_END_PATTERN = re.compile(
    _DOUBLE_CRLF + b"|" + _VERSION_PATTERN.pattern + rb"(?!\r\n)"
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_MAX_HEADER_BYTES = 8 * 2**20
_MAX_MEMBER_BYTES = 2**31 - 1
_INFLATE_CHUNK_BYTES = 16 * 2**10


class Record(NamedTuple):
    """An intact WARC record and its byte range in the file. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def identity(self) -> tuple[str, str | None]:
        """The deduplication key: record id and block digest."""
        return self.fields["warc-record-id"], self.fields.get("warc-block-digest")

    @property
    def payload(self) -> bytes:
        """The block without the HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range that could not be parsed, with the validation error at its start."""

    start: int
    end: int
    reason: str


class _CorruptDataError(Exception):
    """Raised when validation fails. `inflated` holds any bytes decompressed before the failure."""

    def __init__(self, reason: str, inflated: bytes = b""):
        super().__init__(reason)
        self.inflated = inflated


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialise_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a record, adding its block digest and length and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


def recover_records(archive: bytes, max_depth: int = 8) -> Iterator[Record | Gap]:
    """Yield the intact records of a plain or gzipped archive and the gaps between them.

    After a validation error, parsing resumes at the next valid gzip member or record. Gzip nested
    deeper than `max_depth` is reported as a gap, since a crawled file may decompress to itself.

    A corrupt member is reported as a gap in full. If it holds multiple records, as with whole-file
    gzip, those before the corruption are still yielded if their block digest can be verified.
    """
    offset, gap, recovered_keys = 0, None, set()
    while offset < len(archive):
        try:
            if archive.startswith(_GZIP_MAGIC, offset):
                if not max_depth:
                    raise _CorruptDataError("gzip members nested too deeply")
                content, end = _decompress_member(archive, offset)
                items = (
                    item._replace(start=offset, end=end)
                    for item in recover_records(content, max_depth - 1)
                )
            else:
                record = _record(archive, offset)
                # Skip duplicates: scanning a corrupt member finds its uncompressed records again.
                items, end = (
                    [] if record.identity in recovered_keys else [record]
                ), record.end
        except _CorruptDataError as error:
            next_match = _RECORD_START_PATTERN.search(archive, offset + 1)
            end = next_match.start() if next_match else len(archive)
            gap = gap._replace(end=end) if gap else Gap(offset, end, str(error))
            for record in _recover_leading_records(error.inflated):
                recovered_keys.add(record.identity)
                yield record._replace(start=offset, end=end)
        else:
            if gap:
                yield gap
            gap = None
            yield from items
        offset = end
    if gap:
        yield gap


def _decompress_member(archive: bytes, offset: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        chunk = archive[offset : offset + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptDataError("truncated gzip member", bytes(content))
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptDataError("corrupt gzip member", bytes(content)) from None
        if len(content) > _MAX_MEMBER_BYTES:
            raise _CorruptDataError("gzip member larger than a row can be")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _recover_leading_records(inflated: bytes) -> Iterator[Record]:
    """Yield the intact records at the start of a corrupt gzip member.

    Each record must have a verified digest and be followed by a version line.
    """
    offset = 0
    with suppress(_CorruptDataError):
        while _VERSION_PATTERN.match(
            inflated, (record := _record(inflated, offset)).end
        ):
            if _parse_block_digest(record.fields)[0] in _DIGEST_ALGORITHMS:
                yield record
            offset = record.end


def _record(archive: bytes, offset: int) -> Record:
    version_match = _VERSION_PATTERN.match(archive, offset)
    if not version_match:
        raise _CorruptDataError("no version line")
    end_match = _HEADER_END_PATTERN.search(
        archive, offset + 1, offset + _MAX_HEADER_BYTES
    )
    if not end_match or end_match[0] != _DOUBLE_CRLF:
        raise _CorruptDataError("truncated header")
    header_end = end_match.start()
    header = _FOLDED_LINE_PATTERN.sub(
        " ", archive[version_match.end() : header_end].decode(errors="replace")
    )
    lines = [line.partition(":") for line in header.split("\r\n")]
    fields = {name.lower(): value.strip() for name, _, value in lines}
    has_required_fields = {"warc-type", "warc-record-id", "warc-date"} <= fields.keys()
    length_match = re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
    if not (
        has_required_fields and length_match and all(colon for _, colon, _ in lines)
    ):
        raise _CorruptDataError("malformed header")

    block_start = header_end + len(_DOUBLE_CRLF)
    block_end = block_start + int(length_match[0])
    if not archive.startswith(_DOUBLE_CRLF, block_end):
        raise _CorruptDataError("wrong content length")
    block = archive[block_start:block_end]
    if not _digest_matches(block, *_parse_block_digest(fields)):
        raise _CorruptDataError("wrong block digest")
    return Record(offset, block_end + len(_DOUBLE_CRLF), fields, block)


def _parse_block_digest(fields: dict[str, str]) -> tuple[str, str]:
    """Return the lowercase algorithm and value of a record's block digest."""
    algorithm, _, value = fields.get("warc-block-digest", "").lower().partition(":")
    return algorithm, value


def _digest_matches(content: bytes, algorithm: str, expected: str) -> bool:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return expected.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))
