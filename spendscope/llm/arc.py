"""Conversion of legacy ARC web archives, versions 1 and 2, to WARC.

An ARC file starts with a ``filedesc:`` record whose block declares the version. Each record has one header line, with
version-specific fields ending in a length, followed by a block of that many bytes. Files may be concatenated.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.archive_files import read_archives, read_block
from spendscope.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    RESOURCE,
    RESPONSE,
    WARC_RECORD_SCHEMA,
    WARCINFO,
    labelled_digest,
    record_id,
    split_http,
    with_revisits,
    write_warc,
)
from spendscope.schemas import INT, LONG, TEXT, extend_schema

# Header patterns by version. Old crawlers allowed spaces in URLs and content types, so the date anchors the match.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{12}|\d{14}) (?P<type>.*?)"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS_PATTERN} (?P<length>\d{{1,18}})"),
    2: re.compile(
        rf"{_COMMON_FIELDS_PATTERN} (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+)"
        r" (?P<length>\d{1,18})"
    ),
}
_VERSION_BLOCK_PREFIX = "filedesc:"
_MAX_HEADER_BYTES = 2**20

CONVERTED_RECORD_SCHEMA = extend_schema(
    WARC_RECORD_SCHEMA, arc_file=TEXT, arc_offset=LONG, arc_version=INT, error=TEXT
)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ARC files at ``path`` as WARC records, each with its source file and offset.

    The record ID is derived from the file name, offset, header and payload, so it is stable across runs. Dates are
    converted to ISO 8601. Version blocks map to ``warcinfo``, HTTP and DNS responses to ``response``, and everything
    else to ``resource``. The digest covers the payload only, excluding the HTTP headers.

    Each corrupt section yields one row with an ``error`` and no record fields, and parsing resumes at the next header
    line. An empty file yields no rows.
    """
    return read_archives(spark, path, parse_arc, CONVERTED_RECORD_SCHEMA)


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_dir: str,
    min_revisit_bytes: int = 1000,
    order: Column | str = "date",
    damage_path: str | None = None,
) -> DataFrame:
    """Convert ARC files into a new directory of WARC files, deduplicating payloads, and return the file manifest.

    Among responses with identical payloads of at least ``min_revisit_bytes``, all but the first by ``order`` become
    revisit records. Corrupt input fails the conversion before anything is written, unless ``damage_path`` is set,
    in which case the errors are written to a table at that path.
    """
    records = read_arc(spark, arc_path)
    is_valid = F.col("error").isNull()
    if damage_path is None:
        error_message = F.format_string(
            "%s at byte %d: %s", "arc_file", "arc_offset", "error"
        )
        is_valid = F.assert_true(is_valid, error_message).isNull()
    else:
        records.filter(~is_valid).select(
            "arc_file", "arc_offset", "error"
        ).write.parquet(damage_path)
    return write_warc(
        with_revisits(records.filter(is_valid), min_revisit_bytes, order), warc_dir
    )


def parse_arc(stream: BinaryIO, file: str) -> Iterator[dict]:
    """Parse one ARC file into ``CONVERTED_RECORD_SCHEMA`` rows. Offsets are in uncompressed bytes."""
    version, offset, in_corrupt_section = 1, 0, False
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if header := line.strip().decode(errors="replace"):
                source_location = {"arc_file": file, "arc_offset": offset}
                try:
                    record = _convert_record(
                        header, stream, version, f"{file.rpartition('/')[2]} {offset}"
                    )
                except ValueError as error:
                    if not in_corrupt_section:
                        yield source_location | {"error": str(error)}
                    in_corrupt_section = True
                else:
                    yield source_location | record
                    version, in_corrupt_section = record["arc_version"], False
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {
            "arc_file": file,
            "arc_offset": offset,
            "error": f"the rest cannot be decompressed: {error}",
        }


def _convert_record(
    header: str, stream: BinaryIO, version: int, source_location: str
) -> dict:
    """Read the block declared by a header line and convert the record to WARC fields."""
    is_version_block = header.startswith(_VERSION_BLOCK_PREFIX)
    # The version is unknown until the version block is read. The version 1 pattern extracts the length for both.
    fields = _HEADER_PATTERNS[1 if is_version_block else version].fullmatch(header)
    if not fields:
        raise ValueError(f"not a header line of version {version}")
    block = read_block(stream, int(fields["length"]))
    if len(block) < int(fields["length"]):
        raise ValueError(
            f"the file ends after {len(block)} of {fields['length']} declared bytes"
        )
    if is_version_block:
        if block[:2] not in (b"1 ", b"2 "):
            raise ValueError("the version is neither 1 nor 2")
        version = int(block[:1])
    elif stream.read(1).strip():
        raise ValueError(
            f"the record does not end after its {fields['length']} declared bytes"
        )

    http_head, payload = split_http(block)
    digest = labelled_digest(payload)
    record = {
        "record_id": record_id(f"{source_location} {header} {digest}"),
        "date": datetime.fromisoformat(
            f"{fields['date'][:8]}T{fields['date'][8:]}"
        ).isoformat()
        + "Z",
        "http_head": http_head,
        "payload": payload,
        "arc_version": version,
    }
    if is_version_block:
        return record | {"record_type": WARCINFO, "content_type": "text/plain"}
    declared_type = (
        fields["type"] if "/" in fields["type"] else "application/octet-stream"
    )
    return record | {
        "record_type": RESPONSE if http_head or header.startswith("dns:") else RESOURCE,
        "target_uri": fields["url"].replace(" ", "%20"),
        "ip_address": None if fields["ip"] in ("-", "0.0.0.0") else fields["ip"],
        "content_type": HTTP_RESPONSE_CONTENT_TYPE if http_head else declared_type,
        "payload_digest": digest,
    }
