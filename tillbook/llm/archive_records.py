"""Record-level parsing of ARC (versions 1 and 2) and WARC 1.1 files, and serialization to WARC."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CORRUPTION_ERRORS = (EOFError, OSError, zlib.error)
_MAX_HEADER_BYTES = 2**16
_MAX_GZIP_MEMBER_BYTES = 2**24 - 1
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_VERSION_BLOCK_PREFIX = b"filedesc:"
# Version 2 adds result code, checksum, location, offset and file name. Old crawls have spaces in URLs and MIME types.
_ARC_HEADER_PREFIX = rb"(?P<url>.+?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{12}|\d{14})(?:\d{3})? (?P<type>.*?) "
_ARC_HEADER_SUFFIX = rb"(?P<length>\d{1,18})\r?\n"
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_HEADER_PREFIX + _ARC_HEADER_SUFFIX),
    2: re.compile(
        _ARC_HEADER_PREFIX + rb"(?:-?\d+|-) \S+ \S+ \d+ \S+ " + _ARC_HEADER_SUFFIX
    ),
}
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


class WarcRecord(NamedTuple):
    """A WARC record. ``offset`` is the start of the record, or of its source ARC record, in the decompressed file.

    A record with empty ``fields`` only reports a ``problem``: a section of the file that could not be parsed.
    """

    offset: int
    fields: dict[str, str]
    block: bytes = b""
    problem: str | None = None

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP status line and headers (empty if it is not HTTP) and its payload."""
        if not self.fields.get("Content-Type", "").startswith("application/http"):
            return b"", self.block
        separator = _BLANK_LINE_PATTERN.search(self.block)
        header_end = separator.end() if separator else len(self.block)
        return self.block[:header_end], self.block[header_end:]


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _open_decompressed(content: bytes) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length in a header cannot cause a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _MAX_GZIP_MEMBER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _to_warc_date(arc_date: bytes) -> str | None:
    try:
        date_parts = int(arc_date[:4]), *(
            int(arc_date[i : i + 2]) for i in range(4, len(arc_date), 2)
        )
        return f"{datetime(*date_parts).isoformat()}Z"
    except ValueError:
        return None


def _arc_to_warc_fields(
    header: re.Match, date: str, block: bytes, location: str
) -> dict[str, str]:
    """Build the WARC header fields for an ARC record. The ID is derived from ``location``, so it is stable on reruns."""
    fields = {
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, location)}>",
        "WARC-Date": date,
    }
    if header["url"].startswith(_VERSION_BLOCK_PREFIX):
        return {"WARC-Type": "warcinfo", **fields, "Content-Type": "text/plain"}
    fields["WARC-Target-URI"] = quote(header["url"], _URI_SAFE_CHARS)
    if header["ip"].strip(b"-0."):
        fields["WARC-IP-Address"] = header["ip"].decode()
    if block.startswith(b"HTTP/"):
        return {
            "WARC-Type": "response",
            **fields,
            "Content-Type": "application/http; msgtype=response",
        }
    media_type = (
        quote(header["type"], _URI_SAFE_CHARS + ' "')
        if b"/" in header["type"]
        else "application/octet-stream"
    )
    return {"WARC-Type": "resource", **fields, "Content-Type": media_type}


def read_arc(content: bytes, path: str) -> Iterator[WarcRecord]:
    """Parse a plain or gzipped ARC file, yielding each record as its WARC equivalent.

    A version block sets the format of the header lines that follow. Records are delimited by their declared lengths, so
    a payload may safely look like a header. After an invalid header line, parsing resumes at the next valid one.
    """
    stream = _open_decompressed(content)
    version = 1
    offset = 0
    resyncing = False
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            start, offset = offset, offset + len(line)
            is_version_block = line.startswith(_VERSION_BLOCK_PREFIX)
            header = _ARC_HEADER_PATTERNS[1 if is_version_block else version].fullmatch(
                line
            )
            date = header and _to_warc_date(header["date"])
            if not date:
                if line.strip() and not resyncing:
                    resyncing = True
                    yield WarcRecord(start, {}, problem="not a valid header line")
                continue
            block = _read_up_to(stream, int(header["length"]))
            offset, resyncing = offset + len(block), False
            record = WarcRecord(
                start,
                _arc_to_warc_fields(header, date, block, f"{path}#{start}"),
                block,
            )
            if is_version_block:
                version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
                if version is None:
                    yield WarcRecord(start, {}, problem="unknown ARC version")
                    return
            else:
                record.fields["WARC-Payload-Digest"] = digest(record.http_parts()[1])
            if len(block) < int(header["length"]):
                record.fields["WARC-Truncated"] = "unspecified"
                record = record._replace(problem="shorter than its declared length")
            yield record
    except _CORRUPTION_ERRORS as error:
        yield WarcRecord(offset, {}, problem=f"damaged compression: {error}")


def to_revisit_record(
    record: WarcRecord, original_id: str, original_uri: str, original_date: str
) -> WarcRecord:
    """Convert a response to a revisit record, replacing its payload with a reference to the original record."""
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": original_date,
    }
    return record._replace(
        fields=record.fields | revisit_fields, block=record.http_parts()[0]
    )


def compress_gzip_members(content: bytes, level: int) -> bytes:
    """Compress ``content`` as one gzip member, or as several if it is 16 MiB or larger.

    Keeping each member's uncompressed size below 16 MiB guarantees that the last byte of the output is zero.
    """
    chunks = (
        content[start : start + _MAX_GZIP_MEMBER_BYTES]
        for start in range(0, len(content), _MAX_GZIP_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(chunk, level, mtime=0) for chunk in chunks)


def serialize_warc_record(record: WarcRecord) -> bytes:
    fields = record.fields | {
        "WARC-Block-Digest": digest(record.block),
        "Content-Length": len(record.block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        (b"WARC/1.1\r\n", header.encode(), b"\r\n", record.block, b"\r\n\r\n")
    )


def _read_warc_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line, normalizing the case of names and joining folded lines."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = (
                name.title()
                .replace("Warc", "WARC")
                .replace("-Id", "-ID")
                .replace("-Uri", "-URI")
            )
            fields[name] = value.strip()
    return fields


def read_warc(content: bytes) -> Iterator[WarcRecord]:
    """Parse a plain or gzipped WARC file, validating each record's length and SHA-1 block digest."""
    stream = _open_decompressed(content)
    start = 0
    resyncing = False
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if not line.strip():
                continue
            start = stream.tell() - len(line)
            fields = _read_warc_fields(stream) if line.startswith(b"WARC/") else {}
            if not re.fullmatch("[0-9]{1,18}", fields.get("Content-Length", "")):
                if not resyncing:
                    yield WarcRecord(start, {}, problem="not a valid record header")
                resyncing = True
                continue
            block, resyncing, problem = (
                _read_up_to(stream, int(fields["Content-Length"])),
                False,
                None,
            )
            if len(block) < int(fields["Content-Length"]):
                problem = "shorter than its declared length"
            elif (declared_digest := fields.get("WARC-Block-Digest", "")).startswith(
                "sha1:"
            ) and declared_digest != digest(block):
                problem = "the block does not match its digest"
            yield WarcRecord(start, fields, block, problem)
    except _CORRUPTION_ERRORS as error:
        yield WarcRecord(start, {}, problem=f"damaged compression: {error}")
