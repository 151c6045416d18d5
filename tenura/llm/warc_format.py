"""Read and write WARC 1.1 (ISO 28500) streams in chunks to avoid loading entire records into memory."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

# Size limit for each WARC or HTTP header block, so that a corrupt file can't exhaust memory.
MAX_HEAD_BYTES = 16 << 20

_RECORD_END = b"\r\n\r\n"
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_LINE_BREAKS = str.maketrans({"\r": "%0D", "\n": "%0A"})


class Chunk(NamedTuple):
    """A slice of a record's payload. Every record has at least one chunk, and each carries the record's ``headers``.

    ``running_sha1`` is the payload digest up to and including this chunk. ``intact`` is the checksum validation
    result, set only on the last chunk of a record that declares a SHA-1 digest for its own payload.
    """

    record_id: str | None
    chunk_no: int
    headers: dict[str, str]
    http_head: bytes
    payload_bytes: int
    data: bytes
    is_last: bool | None = None
    running_sha1: str | None = None
    intact: bool | None = None


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield record chunks from an uncompressed stream. Raise ``ValueError`` on a malformed or truncated record."""
    while line := stream.readline(MAX_HEAD_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        headers = _parse_fields(_read_head(stream, MAX_HEAD_BYTES))
        fields = {name.lower(): value for name, value in headers.items()}
        if not fields.get("content-length", "").isdigit():
            raise ValueError(f"record {fields.get('warc-record-id')} has no length")
        block_bytes = int(fields["content-length"])
        is_http = "application/http" in fields.get("content-type", "")
        http_head = (
            _read_head(stream, min(block_bytes, MAX_HEAD_BYTES)) if is_http else b""
        )
        payload_bytes = block_bytes - len(http_head)
        digest = hashlib.sha1()
        for chunk_no, offset in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
            read_size = min(chunk_bytes, payload_bytes - offset)
            data = stream.read(read_size)
            is_last = offset + read_size == payload_bytes
            if len(data) < read_size or (
                is_last and stream.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise ValueError(
                    f"record {fields.get('warc-record-id')} is not as long as it says"
                )
            digest.update(data)
            intact = _verify_digest(fields, digest.digest()) if is_last else None
            metadata = (
                fields.get("warc-record-id"),
                chunk_no,
                headers,
                http_head,
                payload_bytes,
            )
            yield Chunk(*metadata, data, is_last, digest.hexdigest(), intact)


def write_records(
    chunks: Iterable[Chunk], stream: BinaryIO, max_bytes: int, compression_level: int
) -> int:
    """Write one gzip member per record until the stream reaches ``max_bytes``, and return the record count."""
    record_count = 0
    expected_chunk = None
    remaining_bytes = 0
    for chunk in chunks:
        if (chunk.record_id, chunk.chunk_no) != (
            expected_chunk or (chunk.record_id, 0)
        ):
            raise ValueError(
                f"chunk {chunk.chunk_no} of record {chunk.record_id} is out of order"
            )
        if not expected_chunk:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_MEMBER)
            remaining_bytes = chunk.payload_bytes
            stream.write(compressor.compress(_serialize_head(chunk)))
        stream.write(compressor.compress(chunk.data))
        remaining_bytes -= len(chunk.data)
        expected_chunk = (
            (chunk.record_id, chunk.chunk_no + 1) if remaining_bytes else None
        )
        if not expected_chunk:
            stream.write(compressor.compress(_RECORD_END) + compressor.flush())
            record_count += 1
            if stream.tell() >= max_bytes:
                break
    if expected_chunk:
        raise ValueError(
            f"the chunks of record {expected_chunk[0]} don't add up to its payload"
        )
    return record_count


def _serialize_head(chunk: Chunk) -> bytes:
    fields = {
        name: value
        for name, value in chunk.headers.items()
        if name.lower() != "content-length"
    }
    fields["Content-Length"] = str(len(chunk.http_head) + chunk.payload_bytes)
    lines = (
        f"{name}: {value.translate(_LINE_BREAKS)}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + chunk.http_head


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_fields(head: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in (
        head.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
        .split("\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _verify_digest(fields: dict[str, str], digest: bytes) -> bool | None:
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if (
        algorithm != "SHA1"
        or fields.get("warc-type") == "revisit"
        or "warc-segment-number" in fields
    ):
        return None
    return expected_digest in (digest.hex().upper(), base64.b32encode(digest).decode())
