"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 2**14
_DECOMPRESS_CHUNK_BYTES = 2**18
_MAX_HEADER_BYTES = 2**24


class Record(NamedTuple):
    """A parsed record and the file offset of its gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes
    problem: str | None


class RecordFramingError(ValueError):
    """Raised when a valid gzip member does not contain exactly one record."""


def compute_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its block digest and length and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in a single pass, holding one in memory at a time.

    Framing errors and digest mismatches are reported in `problem`, and reading resumes at the next member.
    A decompression error is also reported but ends the stream, because the next member cannot be located.
    """
    reader = _GzipMemberReader(stream)
    while reader.advance():
        try:
            try:
                yield _build_validated_record(
                    reader.offset, *_read_headers_and_block(reader)
                )
            except RecordFramingError as error:
                reader.skip_rest()
                yield Record(reader.offset, {}, {}, b"", str(error))
        except (zlib.error, EOFError) as error:
            yield Record(reader.offset, {}, {}, b"", f"broken gzip member: {error}")
            return


class _GzipMemberReader:
    """Reads the gzip members of a stream sequentially, decompressing on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._compressed = b""
        self._bytes_read = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()
        self.offset = 0

    def advance(self) -> bool:
        """Move to the next member. Return False at the end of the stream."""
        self._inflater, self._inflated = zlib.decompressobj(_GZIP_WBITS), bytearray()
        self.offset = self._bytes_read - len(self._compressed)
        return self._has_input()

    def read(self, size: int) -> bytes:
        """Read up to `size` decompressed bytes from the current member."""
        while len(self._inflated) < size and self._inflate():
            pass
        chunk = bytes(self._inflated[:size])
        del self._inflated[:size]
        return chunk

    def read_header(self) -> bytes:
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > _MAX_HEADER_BYTES or not self._inflate():
                raise RecordFramingError("the header has no end")
        return self.read(end + len(_BLANK_LINE))

    def skip_rest(self) -> None:
        while self._inflate():
            self._inflated.clear()

    def _has_input(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(_READ_CHUNK_BYTES)
            self._bytes_read += len(self._compressed)
        return bool(self._compressed)

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        if not self._has_input():
            raise EOFError("the file ends inside it")
        self._inflated += self._inflater.decompress(
            self._compressed, _DECOMPRESS_CHUNK_BYTES
        )
        self._compressed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line. A line starting with whitespace continues the previous one."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    lines = (line.partition(":") for line in text.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Read the headers and block. Only Content-Length delimits the block, so it may contain WARC-like data."""
    raw_header = reader.read_header()
    headers = _parse_header_fields(raw_header)
    length = headers.get("content-length", "")
    if (
        not raw_header.startswith(b"WARC/")
        or not length.isdecimal()
        or len(length) > 18
    ):
        raise RecordFramingError("no WARC header with a length")
    block = reader.read(int(length))
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise RecordFramingError("the block does not have the stated length")
    return headers, block


def _build_validated_record(
    offset: int, headers: dict[str, str], block: bytes
) -> Record:
    http_header, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    problem = None
    if not _matches_digest(block, headers.get("warc-block-digest")):
        problem = "wrong block digest"
    # A revisit carries the payload digest of the original record, so it cannot be verified here.
    elif headers.get("warc-type") != "revisit" and not _matches_digest(
        payload, headers.get("warc-payload-digest")
    ):
        problem = "wrong payload digest"
    return Record(offset, headers, _parse_header_fields(http_header), payload, problem)


def _matches_digest(data: bytes, expected_digest: str | None) -> bool:
    """Check `data` against a base32 or hex digest such as `sha1:VALUE`. A missing digest counts as a match."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
