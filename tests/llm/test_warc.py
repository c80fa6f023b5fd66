"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupt."""

import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rezone.llm.warc import read_warc, scan_records, write_warc
from rezone.llm.warc_format import (
    MalformedRecordError,
    parse_http_payload,
    build_http_response,
    serialise_record,
)
from tests.llm.support import count_rows_by, create_df, generate_text

CHUNKED_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: none\r\n\r\n"
)


def create_pages_df(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def build_continuation_record(name, segment_number, block, total_length=None):
    headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
        "WARC-Target-URI": name,
    }
    if segment_number == 1:
        return serialise_record(
            {"WARC-Type": "resource", "WARC-Record-ID": f"<{name}>", **headers}, block
        )
    return serialise_record(
        {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": f"<{name}>", **headers},
        block,
    )


@given(st.binary() | st.just(b"0\r\n\r\n"), st.integers(1, 20))
def test_chunk_framing_round_trip(payload, chunk_bytes):
    assert parse_http_payload(build_http_response(payload, chunk_bytes)) == payload


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    assert (
        parse_http_payload(
            CHUNKED_RESPONSE_HEADERS
            + b"A;x=1\r\n0123456789\r\n1\r\n!\r\n0\r\nExpires: never\r\n\r\n"
        )
        == b"0123456789!"
    )
    assert parse_http_payload(b"HTTP/1.0 200 OK\r\n\r\n3\r\nabc") == b"3\r\nabc"


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"5\r\nabc\r\n0\r\n\r\n", b"x\r\n"]
)
def test_malformed_chunk_framing_raises(body):
    with pytest.raises(MalformedRecordError):
        parse_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_segmented_pages_round_trip_across_archives(spark, tmp_path):
    long_text = generate_text(random.Random(0), 4000)
    edge_case_text = "😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        (4, "d", long_text),
        (3, "c", long_text),
        (None, "e", long_text),
        (5, "a b\r\nX: y", edge_case_text),
    ]
    rows += [
        (6, None, None),
        (7, "f", ""),
        (8, "g", "twice"),
        (8, "g", "twice"),
        (None, "h", "unnumbered"),
    ]
    write_warc(
        create_pages_df(spark, rows),
        f"{tmp_path}/out",
        segment_bytes=1000,
        chunk_bytes=77,
        archive_bytes=7000,
    )

    files = list((tmp_path / "out").glob("*.warc.gz"))
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    assert (
        len(
            count_rows_by(
                scan_records(spark, f"{tmp_path}/out").where(
                    "record_type = 'continuation'"
                ),
                "archive",
            )
        )
        > 3
    )
    records = read_warc(spark, f"{tmp_path}/out").collect()
    by_id = {record.record_id: record for record in records}
    assert not any(record.problem for record in records) and len(by_id) == len(rows)
    assert Counter(
        (r.page_id, r.url, r.payload) for r in records if r.record_type == "response"
    ) == Counter(
        [
            (3, "c", long_text.encode()),
            (5, "a%20b%0D%0AX:%20y", edge_case_text.encode()),
            (6, "about:blank", b""),
            (8, "g", b"twice"),
            (None, "h", b"unnumbered"),
        ]
    )
    revisits = {
        (r.page_id, by_id[r.refers_to_id].page_id)
        for r in records
        if r.record_type == "revisit"
    }
    assert revisits == {(4, 3), (None, 3), (7, 6), (8, 8)}


def test_corruption_is_reported_per_record(spark, tmp_path):
    bad_digest_headers = {
        "WARC-Type": "resource",
        "WARC-Target-URI": "altered",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *(
                    build_continuation_record(
                        "sound", n, b"\xff%d" % n, 24 if n == 11 else None
                    )
                    for n in (11, *range(1, 11), 2)
                ),
                *(
                    build_continuation_record("holed", 1, b"a"),
                    build_continuation_record("holed", 3, b"c", 3),
                ),
                *(
                    build_continuation_record("short", 1, b"a"),
                    build_continuation_record("short", 2, b"b", 5),
                ),
                *(
                    build_continuation_record("endless", 1, b"a"),
                    build_continuation_record("headless", 2, b"b", 1),
                ),
                serialise_record(bad_digest_headers, b"x"),
                build_continuation_record("cut", 1, b"0123456789")[:-8],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(build_continuation_record("lost", 1, b"a"))[:30]
    )
    assert set(
        count_rows_by(read_warc(spark, str(tmp_path)), "url", "payload", "problem")
    ) == {
        ("sound", b"".join(b"\xff%d" % n for n in range(1, 12)), None),
        ("holed", None, "missing segment"),
        ("short", None, "wrong total length"),
        ("endless", None, "missing segment"),
        ("headless", None, "missing segment"),
        ("altered", b"x", "wrong payload digest"),
        (None, None, "archive ends within a record"),
        (None, None, "broken compression"),
    }


def test_empty_table(spark, tmp_path):
    write_warc(create_pages_df(spark, []), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").count() == 0
