"""Tests for ARC and WARC handling. All archives are synthetic, and some are deliberately corrupt."""

import gzip
import hashlib
import io
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendscope.llm import arc, warc
from tests.llm.support import preserves_clashing_columns, with_clashing_columns
from tests.support import make_df, collect_dicts

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(
    version, url, block, date="19961104142103", content_type="text/html"
):
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {content_type} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version):
    return make_arc_record(
        version,
        "filedesc://old.arc",
        b"%d 0 Test\nURL IP-address\n" % version,
        content_type="text/plain",
    )


def parse_arc_bytes(content):
    return list(arc.parse_arc(io.BytesIO(content), "folder/old.arc"))


@pytest.mark.parametrize("version", [1, 2])
def test_arc_versions_map_to_same_warc_fields(version):
    content = make_version_block(version) + b"".join(
        [
            make_arc_record(
                version,
                "http://example.org/a b",
                HTTP_HEADER + b"abc",
                content_type="text/html; charset=x",
            ),
            make_arc_record(
                version, "dns:example.org", b"answer", "199611041421", "text/dns"
            ),
            make_arc_record(
                version, "ftp://example.org/f", b"", content_type="no-type"
            ),
        ]
    )
    records = parse_arc_bytes(content)
    assert [
        (row["record_type"], row.get("target_uri"), row["date"], row["content_type"])
        for row in records
    ] == [
        ("warcinfo", None, "1996-11-04T14:21:03Z", "text/plain"),
        (
            "response",
            "http://example.org/a%20b",
            "1996-11-04T14:21:03Z",
            "application/http; msgtype=response",
        ),
        ("response", "dns:example.org", "1996-11-04T14:21:00Z", "text/dns"),
        (
            "resource",
            "ftp://example.org/f",
            "1996-11-04T14:21:03Z",
            "application/octet-stream",
        ),
    ]
    assert records[1]["payload_digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert records[1]["ip_address"] == "192.0.2.7"
    assert (
        records == parse_arc_bytes(content)
        and len({row["record_id"] for row in records}) == 4
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2]),
            st.binary() | st.just(make_version_block(1) + b"\r\n\r\nWARC/1.1\r\n"),
        )
    )
)
@settings(deadline=None, database=None)
def test_conversion_preserves_payloads_in_concatenated_files(pages):
    content = b"".join(
        make_version_block(version)
        + make_arc_record(version, "http://a/", HTTP_HEADER + body)
        for version, body in pages
    )
    warc_bytes = b"".join(map(warc.encode_record, parse_arc_bytes(content)))
    responses = list(warc.parse_warc(io.BytesIO(warc_bytes), "new.warc"))[1::2]
    assert [(row["http_head"], row["payload"]) for row in responses] == [
        (HTTP_HEADER, body) for _, body in pages
    ]


@pytest.mark.parametrize(
    ("damage", "error"),
    [
        (b"no header\nnor this\n", "not a header line of version 2"),
        (make_arc_record(1, "http://a/", b"x"), "not a header line of version 2"),
        (make_arc_record(2, "http://a/", b"x", date="19961304142103"), "month must be"),
        (
            make_arc_record(2, "http://a/", b"ab").replace(b"ab\n", b"abcdef\n"),
            "does not end after its 2 declared bytes",
        ),
    ],
)
def test_parser_recovers_after_corrupt_record(damage, error):
    _, corrupt_record, valid_record = parse_arc_bytes(
        make_version_block(2) + damage + make_arc_record(2, "http://b/", HTTP_HEADER)
    )
    assert error in corrupt_record["error"] and corrupt_record["arc_offset"] == len(
        make_version_block(2)
    )
    assert valid_record["target_uri"] == "http://b/"


def test_reports_truncated_files():
    content = make_version_block(1) + make_arc_record(
        1, "http://a/", HTTP_HEADER + b"x" * 100
    )
    assert "ends after" in parse_arc_bytes(content[:-50])[-1]["error"]
    truncated_gzip = gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(content)[:-20]))
    assert (
        "cannot be decompressed"
        in list(arc.parse_arc(truncated_gzip, "old.arc.gz"))[-1]["error"]
    )
    with pytest.raises(ValueError, match="declared length"):
        list(
            warc.parse_warc(
                io.BytesIO(warc.encode_record(parse_arc_bytes(content)[1])[:-50]),
                "new.warc",
            )
        )


def test_conversion_deduplicates_payloads_and_index_resolves_revisits(
    spark, tmp_path, either_plan
):
    large_payload = "é".encode() * 2_000_000
    arc_dir = tmp_path / "old files"
    warc_dir = tmp_path / "new files"
    arc_dir.mkdir()
    small_records = [
        make_arc_record(1, f"http://small/{i}", HTTP_HEADER + b"hi") for i in range(2)
    ]
    (arc_dir / "1.arc").write_bytes(
        b"".join(
            [
                make_version_block(1),
                *[make_arc_record(1, "http://later/", HTTP_HEADER + large_payload)] * 2,
                *small_records,
            ]
        )
    )
    members = [
        make_version_block(2),
        make_arc_record(
            2, "http://first/", HTTP_HEADER + large_payload, "19950101000000"
        ),
    ]
    (arc_dir / "2.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (arc_dir / "empty.arc").touch()

    assert (
        sum(
            row.n_records
            for row in arc.convert_arc(spark, str(arc_dir), str(warc_dir)).collect()
        )
        == 7
    )
    index_df = warc.index_captures(warc.read_warc(spark, str(warc_dir)))
    large_metadata, small_metadata = (
        (len(body), hashlib.sha1(body).hexdigest()) for body in (large_payload, b"hi")
    )
    assert sorted(
        index_df.select("target_uri", "record_type", *index_df.columns[-3:]).collect()
    ) == [
        ("http://first/", "response", *large_metadata, None),
        *[("http://later/", "revisit", *large_metadata, "http://first/")] * 2,
        *[(f"http://small/{i}", "response", *small_metadata, None) for i in range(2)],
    ]
    assert sum(
        len(gzip.decompress(file.read_bytes())) for file in warc_dir.iterdir()
    ) < 1.01 * len(large_payload)
    first_member = zlib.decompressobj(wbits=31).decompress(
        next(warc_dir.glob("*.warc.gz")).read_bytes()
    )
    assert first_member.count(b"WARC/1.1") == 1
    with pytest.raises(FileExistsError):
        arc.convert_arc(spark, str(arc_dir), str(warc_dir))


def test_conversion_fails_on_corrupt_records_unless_damage_path_is_set(spark, tmp_path):
    (tmp_path / "old.arc").write_bytes(
        make_version_block(1)
        + b"broken\n"
        + make_arc_record(1, "http://a/", HTTP_HEADER)
    )
    arc_path, warc_dir, errors_path = (
        str(tmp_path / name) for name in ("old.arc", "new", "damage")
    )
    with pytest.raises(Exception, match="old.arc at byte"):
        arc.convert_arc(spark, arc_path, warc_dir)
    assert not (tmp_path / "new").exists()
    assert (
        arc.convert_arc(spark, arc_path, warc_dir, damage_path=errors_path)
        .first()
        .n_records
        == 2
    )
    assert spark.read.parquet(errors_path).count() == 1


def test_warc_round_trip_handles_nulls_ties_duplicates_and_empty_input(spark, tmp_path):
    response = {
        "record_type": "response",
        "payload_digest": "sha1:X",
        "payload": b"same",
        "target_uri": "a:\r\nb",
    }
    rows = [
        response | {"record_id": record_id} for record_id in ("<b>", "<a>", "<a>", None)
    ] + [{}]
    deduplicated_df = warc.with_revisits(
        with_clashing_columns(make_df(spark, rows, warc.WARC_RECORD_SCHEMA)),
        min_bytes=4,
    )
    assert preserves_clashing_columns(collect_dicts(deduplicated_df))
    warc.write_warc(deduplicated_df, str(tmp_path / "some"))
    actual_df = warc.read_warc(spark, str(tmp_path / "some")).filter(
        "record_type IS DISTINCT FROM 'warcinfo'"
    )
    actual_df = actual_df.orderBy("record_id", "record_type")
    assert actual_df.select(
        "record_type", "target_uri", "refers_to", "payload"
    ).collect() == [
        (None, None, None, b""),
        *[("response", "a:  b", None, b"same")] * 3,
        ("revisit", "a:  b", "<a>", b""),
    ]
    assert warc.write_warc(deduplicated_df.limit(0), str(tmp_path / "none")).isEmpty()
    assert warc.index_captures(warc.read_warc(spark, str(tmp_path / "none"))).isEmpty()
