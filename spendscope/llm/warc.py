"""WARC 1.1 archives (ISO 28500): reading, writing, deduplication with revisit records, and capture indexing."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.archive_files import read_archives, read_block, write_archives
from spendscope.llm.frames import BINARY, PassthroughColumns
from spendscope.plans.joins import join_lookup
from spendscope.plans.storage import materialize
from spendscope.schemas import TEXT, make_schema

RESPONSE = "response"
RESOURCE = "resource"
REVISIT = "revisit"
WARCINFO = "warcinfo"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

# Maps column names to their standard WARC header names.
_HEADER_BY_FIELD = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# A record's content block is its ``http_head``, which may be empty, followed by its ``payload``.
WARC_RECORD_SCHEMA = make_schema(
    **dict.fromkeys(_HEADER_BY_FIELD, TEXT), http_head=BINARY, payload=BINARY
)


def record_id(name: str) -> str:
    """Return a deterministic record id derived from ``name``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head (including the blank line) and payload. Non-HTTP blocks get an empty head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = re.search(rb"\n\r?\n", block)
    head_end = blank_line.end() if blank_line else len(block)
    return block[:head_end], block[head_end:]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one ``WARC_RECORD_SCHEMA`` row per record. Fails on malformed files."""
    return read_archives(spark, path, parse_warc, WARC_RECORD_SCHEMA)


def write_warc(records: DataFrame, output_dir: str) -> DataFrame:
    """Write ``WARC_RECORD_SCHEMA`` rows to a new directory and return its file listing. Null fields are omitted."""
    return write_archives(
        records.select(*WARC_RECORD_SCHEMA.names),
        output_dir,
        ".warc.gz",
        _encode_warcinfo,
        encode_record,
    )


def with_revisits(
    records: DataFrame, min_bytes: int = 1000, order: Column | str = "date"
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes``, converting all but the first by ``order`` to revisits.

    ``order`` is an expression over ``WARC_RECORD_SCHEMA`` columns; ties are broken by the lowest ``record_id``. A
    revisit keeps its HTTP head and payload digest but not the payload. Records with a null digest or id are unchanged.
    """
    passthrough = PassthroughColumns(records, *WARC_RECORD_SCHEMA.names)
    is_eligible = (
        (F.col("record_type") == RESPONSE)
        & (F.length("payload") >= min_bytes)
        & F.isnotnull("record_id")
    )
    capture = F.struct(
        F.struct(order).alias("order"), "record_id", "target_uri", "date"
    )
    by_digest = passthrough.rows.filter(is_eligible).groupBy("payload_digest")
    duplicate_digests = by_digest.agg(
        F.min(capture).alias("first"), F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    joined = join_lookup(
        passthrough.rows, duplicate_digests, ["payload_digest"], "left"
    )
    is_duplicate = is_eligible & (F.col("first.record_id") != F.col("record_id"))
    revisit_values = {
        "record_type": F.lit(REVISIT),
        "payload": F.lit(b""),
        "refers_to": F.col("first.record_id"),
        "refers_to_uri": F.col("first.target_uri"),
        "refers_to_date": F.col("first.date"),
    }
    updates = {
        name: F.when(is_duplicate, value).otherwise(F.col(name))
        for name, value in revisit_values.items()
    }
    return passthrough.restore(joined, **updates)


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, resource or revisit, with its ``payload_bytes`` and hex ``payload_sha1``.

    For a revisit, both come from the referenced record, whose URI becomes ``original_uri``. All three are null if
    that record is missing from the input.
    """
    captures = records.filter(F.col("record_type").isin(RESPONSE, RESOURCE, REVISIT))
    payload_size = F.length("payload").cast("long").alias("payload_bytes")
    header_cols = ["record_id", "record_type", "target_uri", "date", "refers_to"]
    index = materialize(
        captures.select(
            *header_cols, payload_size, F.sha1("payload").alias("payload_sha1")
        )
    )

    payload_info = F.struct("payload_bytes", "payload_sha1", "target_uri")
    referenced = join_lookup(
        index, index.select("refers_to").distinct().toDF("record_id"), ["record_id"]
    )
    originals = referenced.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max(payload_info).alias("original")
    )
    is_revisit = F.col("record_type") == REVISIT
    revisits = join_lookup(
        index.filter(is_revisit), originals, ["refers_to"], "left"
    ).select(*header_cols, "original.*")
    return (
        index.filter(~is_revisit)
        .withColumn("original_uri", F.lit(None).cast(TEXT))
        .union(revisits)
    )


def encode_record(fields: dict) -> bytes:
    """Serialize a ``WARC_RECORD_SCHEMA`` row to WARC format. Line breaks in header values become spaces."""
    block = (fields.get("http_head") or b"") + (fields.get("payload") or b"")
    header = {
        name: fields[column]
        for column, name in _HEADER_BY_FIELD.items()
        if fields.get(column) is not None
    }
    if fields["record_type"] == REVISIT:
        header["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    header |= {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in header.items()
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_warc(stream: BinaryIO, file: str) -> Iterator[dict]:
    """The records of one file. Blocks are taken by their declared lengths, so they may hold anything."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{file} has no WARC record before byte {stream.tell()}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line.decode(errors="replace"))
        unfolded = re.sub(r"\r?\n[ \t]+", " ", "".join(lines)).split("\n")
        header = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in unfolded)
        }
        length = int(header.get("content-length", -1))
        block = read_block(stream, length)
        if len(block) != length:
            raise ValueError(
                f"{file} has a record without its declared length before byte {stream.tell()}"
            )
        is_http = header.get("content-type", "").startswith("application/http")
        head, payload = split_http(block) if is_http else (b"", block)
        fields = {
            column: header.get(name.lower())
            for column, name in _HEADER_BY_FIELD.items()
        }
        yield fields | {"http_head": head, "payload": payload}


def _encode_warcinfo(name: str) -> bytes:
    info = {
        "record_type": WARCINFO,
        "record_id": f"<{uuid.uuid4().urn}>",
        "date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "content_type": "application/warc-fields",
        "payload": f"software: spendscope\r\nformat: WARC File Format 1.1\r\ndescription: {name}\r\n".encode(),
    }
    return encode_record(info)
