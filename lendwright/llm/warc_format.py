"""WARC records in Zstandard archives: a dictionary in a leading skippable frame, then one frame per record."""

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 1 << 30

# Magic numbers and limits defined by the Zstandard and WARC-Zstandard specifications.
_DATA_FRAME = 0xFD2FB528
_SKIPPABLE_FRAME = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
_MAX_DICTIONARY_BYTES = 8 << 20
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 64 << 10
_READ_BYTES = 8 << 10


class Record(NamedTuple):
    """A WARC record with its frame's offset and length. Header names are lower-cased; ``error`` is None if valid."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes | None
    error: str | None


def serialise_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header section, percent-encoding line breaks in values to prevent header injection."""
    fields = [f"{name}: {value}" for name, value in headers.items()]
    if "\r" in (text := "".join(fields)) or "\n" in text:
        fields = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
    return "\r\n".join([first_line, *fields]).encode() + BLANK_LINE


def serialise(headers: Mapping[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    return b"".join(
        [serialise_headers("WARC/1.1", {**headers, **block_headers}), block, BLANK_LINE]
    )


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary and return its frame and a compressor. With too few samples, no dictionary is used."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=1024, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    content = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def skippable_frame_header(content_bytes: int) -> bytes:
    """Return a frame header that tells readers to skip the next ``content_bytes`` bytes."""
    return struct.pack("<II", _SKIPPABLE_FRAME, content_bytes)


def read_archive(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield the records of a seekable archive, keeping one in memory at a time.

    A frame that cannot be decoded yields a record with an error and no block, and reading resumes at the next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while frame_header := _read_at(stream, offset, 8):
        magic, size = struct.unpack("<II", frame_header.ljust(8, b"\0"))
        try:
            if magic & ~0xF != _SKIPPABLE_FRAME:
                content, length = _decode_frame(
                    stream, offset, decompressor, max_record_bytes
                )
                yield Record(offset, length, *_parse_record(content))
            elif not _read_at(stream, offset + (length := 8 + size) - 1, 1):
                raise zstandard.ZstdError("the archive ends inside a skippable frame")
            elif magic == _DICTIONARY_FRAME:
                decompressor = zstandard.ZstdDecompressor(
                    _read_dictionary(stream, offset + 8, size)
                )
        except zstandard.ZstdError as error:
            length = _find_next_frame(stream, offset + 1) - offset
            yield Record(offset, length, {}, None, f"unreadable frame: {error}")
        offset += length


def parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str] | None]:
    """Return the first line and the headers (None if any line is malformed). Repeated headers are comma-joined."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            return first_line, None
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return first_line, headers


def parse_content_length(headers: Mapping[str, str]) -> int | None:
    length = headers.get("content-length", "")
    return (
        int(length)
        if length.isascii() and length.isdigit() and len(length) < 19
        else None
    )


def digest_differs(expected: str | None, content: bytes) -> bool:
    """Return True if a digest like ``sha1:<base32>`` or ``sha256:<hex>`` mismatches. Unknown algorithms are skipped."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value != digest.hex() and value.rstrip("=") != b32encode(
        digest
    ).decode().lower().rstrip("=")


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes | None, str | None]:
    raw_headers, blank_line, rest = content.partition(BLANK_LINE)
    version, headers = parse_headers(raw_headers)
    if version not in _VERSIONS or headers is None or not blank_line:
        return {}, None, "malformed WARC header"
    target_headers = (
        ("warc-target-uri",) if headers.get("warc-type") in _TYPES_WITH_TARGET else ()
    )
    if missing := [
        name for name in (*_MANDATORY_HEADERS, *target_headers) if name not in headers
    ]:
        return headers, None, f"missing header {', '.join(missing)}"
    block = rest.removesuffix(BLANK_LINE)
    if len(block) == len(rest) or parse_content_length(headers) != len(block):
        return headers, None, "the frame does not hold one record of the stated length"
    return (
        headers,
        block,
        (
            "wrong block digest"
            if digest_differs(headers.get("warc-block-digest"), block)
            else None
        ),
    )


def _read_at(stream: BinaryIO, offset: int, size: int) -> bytes:
    stream.seek(min(offset, stream.seek(0, 2)))
    return stream.read(size)


def _decode_frame(
    stream: BinaryIO,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and compressed length."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    stream.seek(offset)
    while not decoder.eof:
        compressed = stream.read(_READ_BYTES)
        if not compressed:
            raise zstandard.ZstdError("the archive ends inside it")
        content += decoder.decompress(compressed)
        if len(content) > max_bytes:
            raise zstandard.ZstdError(f"it holds more than {max_bytes} bytes")
    return bytes(content), stream.tell() - len(decoder.unused_data) - offset


def _read_dictionary(
    stream: BinaryIO, offset: int, size: int
) -> zstandard.ZstdCompressionDict:
    if size > _MAX_DICTIONARY_BYTES:
        raise zstandard.ZstdError("the dictionary is too large")
    content = _read_at(stream, offset, size)
    if content.startswith(struct.pack("<I", _DATA_FRAME)):
        content, _ = _decode_frame(
            stream, offset, zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(content)


def _find_next_frame(stream: BinaryIO, offset: int) -> int:
    """Return the offset of the next data frame magic number, or the end of the archive if there is none."""
    magic = struct.pack("<I", _DATA_FRAME)
    while (
        len(chunk := _read_at(stream, offset, _READ_BYTES)) == _READ_BYTES
        and magic not in chunk
    ):
        offset += _READ_BYTES - len(magic) + 1
    return offset + (chunk.find(magic) if magic in chunk else len(chunk))
