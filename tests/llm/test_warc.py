"""Test WARC round trips and reading third-party or corrupted archives."""

from __future__ import annotations

import base64
import email
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter, defaultdict
from http.client import HTTPResponse
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddsmith.llm import queries, queries_sql, warc_format
from oddsmith.llm.warc import read_archives, resolve_revisits, write_archives
from oddsmith.llm.warc_format import (
    FormatError,
    encode_chunked,
    format_record,
    decode_chunked,
)
from oddsmith.llm.warc_ranges import RangeReader
from oddsmith.storage import materialize
from tests.llm.corpora import row_counts, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages. One payload mimics WARC record framing, and one URL attempts header injection.
DUPLICATE_HTML = "é" * 500
PAGES = [
    (1, "http://example.org/a", DUPLICATE_HTML),
    (7, None, DUPLICATE_HTML),
    (3, "http://example.org/ü b\r\nWARC-Type: revisit", DUPLICATE_HTML),
    (None, "", DUPLICATE_HTML),
    (4, "http://example.org/", "é" * 499 + "e"),
    (5, "http://example.org/", "é" * 499 + "e"),
    (6, "http://example.org/", None),
    (8, "http://example.org/", ""),
    (
        9,
        "http://example.org/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\x00",
    ),
    (10, "http://example.org/", generate_text(0, 40_000)),
    (10, "http://example.org/", generate_text(0, 40_000)),
    (10, "http://example.org/", "another page under the same id"),
]


def reference_parse_records(archive: bytes):
    """Yield each record's header fields and content block, using only the standard library."""
    while archive:
        header, archive = archive.removeprefix(b"WARC/1.1\r\n").split(b"\r\n\r\n", 1)
        fields = email.message_from_bytes(header)
        length = int(fields["Content-Length"])
        assert archive[length : length + 4] == b"\r\n\r\n" and not fields.defects
        yield fields, archive[:length]
        archive = archive[length + 4 :]


def make_record(page_id: int, block: bytes | None = None) -> bytes:
    """Build a synthetic WARC record."""
    return format_record(
        {"Page-ID": page_id}, block or generate_text(page_id, 90).encode()
    )


@settings(deadline=None)
@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert decode_chunked(encode_chunked(payload, chunk_bytes)) == payload


def test_decode_chunked_skips_extensions_and_trailers_and_rejects_malformed_input():
    encoded = b"A;name=value\r\n0123456789\r\n2\nab\n0\r\nExpires: never\r\n\r\n"
    assert decode_chunked(encoded) == b"0123456789ab"
    for body in (
        b"",
        b"5\r\nabc",
        b"3\r\nabcd\r\n0\r\n\r\n",
        b"3\r\nabc\r\n",
        b"xyz\r\n",
    ):
        with pytest.raises(FormatError):
            decode_chunked(body)


@pytest.mark.usefixtures("either_join")
def test_edge_case_pages_round_trip_across_segments_and_files(spark, tmp_path):
    pages = with_conflicting_columns(
        spark.createDataFrame(PAGES, PAGES_SCHEMA)
    ).coalesce(2)
    output_dir = tmp_path / "out"
    write_archives(
        pages, str(output_dir), segment_bytes=700, chunk_bytes=90, records_per_file=50
    )
    records = resolve_revisits(read_archives(spark, str(output_dir))).collect()

    expected = Counter()
    for page_id, _, html in set(PAGES):
        type_and_reference = (
            ("revisit", 7)
            if html == DUPLICATE_HTML and page_id != 7
            else ("response", None)
        )
        expected[page_id, (html or "").encode(), *type_and_reference] += 1
    actual = Counter(
        (r.page_id, bytes(r.payload), r.record_type, r.refers_to) for r in records
    )
    assert actual == expected and not any(record.problem for record in records)
    uris = {record.page_id: record.target_uri for record in records}
    assert uris[7] == "about:blank"
    assert uris[3] == "http://example.org/%C3%BC%20b%0D%0AWARC-Type:%20revisit"
    assert max(record.n_segments for record in records) > 300

    archives = list(output_dir.glob("*.warc.gz"))
    assert len(archives) > 6
    first_member = zlib.decompressobj(wbits=31).decompress(archives[0].read_bytes())
    assert first_member.startswith(b"WARC/1.1\r\n")
    assert len(list(reference_parse_records(first_member))) == 1


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_reference_parser_reads_written_archives(
    spark, tmp_path, monkeypatch, arrow_can_open
):
    if not arrow_can_open:
        monkeypatch.setattr("oddsmith.llm.warc.can_open", lambda path: False)
    pages = spark.createDataFrame(PAGES, PAGES_SCHEMA).coalesce(2)
    write_archives(pages, str(tmp_path / "out"), segment_bytes=9_000, chunk_bytes=90)
    archives = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("out/*.warc.gz")
    )
    headers, blocks = [], defaultdict(dict)
    for fields, block in reference_parse_records(archives):
        origin_id = fields["WARC-Segment-Origin-ID"] or fields["WARC-Record-ID"]
        blocks[origin_id][int(fields["WARC-Segment-Number"] or 1)] = block
        headers += [fields] * (fields["WARC-Type"] != "continuation")
    actual = Counter()
    for fields in headers:
        segments = blocks[fields["WARC-Refers-To"] or fields["WARC-Record-ID"]]
        message = io.BytesIO(b"".join(block for _, block in sorted(segments.items())))
        response = HTTPResponse(
            SimpleNamespace(makefile=lambda _, stream=message: stream)
        )
        response.begin()
        payload = response.read()
        assert (
            base64.b32decode(fields["WARC-Payload-Digest"][5:])
            == hashlib.sha1(payload).digest()
        )
        actual[fields["Page-ID"] and int(fields["Page-ID"]), payload.decode()] += 1
    assert actual == Counter({(page_id, html or "") for page_id, _, html in PAGES})


@pytest.mark.parametrize("range_bytes", [700, 2**20, None])
def test_corrupted_gzip_member_loses_only_one_record(
    spark, tmp_path, monkeypatch, range_bytes
):
    if range_bytes is None:
        monkeypatch.setattr("oddsmith.llm.warc.can_open", lambda path: False)
    members = [bytearray(gzip.compress(make_record(page_id))) for page_id in range(100)]
    # Deliberately corrupt one byte of the third gzip member.
    members[2][60] ^= 0x55
    (tmp_path / "a b%.warc.gz").write_bytes(b"".join(members))
    rows = read_archives(spark, str(tmp_path), range_bytes=range_bytes or 1).collect()
    (error_message,) = (row.problem for row in rows if row.problem)
    start = len(members[0] + members[1])
    assert error_message.startswith(
        f"broken compression in bytes {start} to {start + len(members[2])} "
    )
    assert sorted(
        (row.page_id, row.payload.decode()) for row in rows if not row.problem
    ) == [
        (page_id, generate_text(page_id, 90)) for page_id in range(100) if page_id != 2
    ]


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_single_byte_corruption_does_not_affect_other_records(name):
    encode = gzip.compress if name.endswith(".gz") else bytes
    records = [encode(make_record(page_id, b"some payload")) for page_id in range(3)]
    for corrupted_index, record in enumerate(records):
        for offset in range(len(record)):
            corrupted_record = (
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
            )
            archive = b"".join(
                [
                    *records[:corrupted_index],
                    corrupted_record,
                    *records[corrupted_index + 1 :],
                ]
            )
            results = RangeReader(io.BytesIO(archive), name).read(0, len(archive))
            valid_records = [
                result for result in results if not isinstance(result, FormatError)
            ]
            ids = {
                fields.get("page-id")
                for fields, block in valid_records
                if block == b"some payload"
            }
            assert (
                ids >= {"0", "1", "2"} - {str(corrupted_index)}
                and len(valid_records) <= 3
            )


@pytest.mark.parametrize(
    "packing", ["plain", "stored", "one member", "members of 500 bytes"]
)
def test_range_reads_treat_nested_archives_as_payload(spark, tmp_path, packing):
    def build_archive(records: list[bytes]) -> bytes:
        data = b"".join(records)
        parts = {
            "stored": records,
            "one member": [data],
            "members of 500 bytes": [
                data[offset : offset + 500] for offset in range(0, len(data), 500)
            ],
        }
        return (
            b"".join(gzip.compress(p, 0) for p in parts[packing])
            if packing in parts
            else data
        )

    blocks = {page_id: generate_text(page_id, 60).encode() for page_id in range(12)}
    blocks[4] = build_archive([make_record(page_id) for page_id in range(100, 104)])
    (tmp_path / "nested").write_bytes(
        build_archive([make_record(*item) for item in blocks.items()])
    )
    rows = read_archives(spark, str(tmp_path), range_bytes=900).collect()
    assert sorted((row.page_id, row.payload) for row in rows) == list(blocks.items())


def test_files_are_read_once_and_payloads_are_not_materialized(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(make_record(n)) for n in range(50))
    )
    materialized_columns = []

    def track_materialization(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    actual = read_archives(
        spark,
        str(tmp_path),
        {"size": F.length("payload")},
        1_000,
        track_materialization,
    )
    assert row_counts(actual, "page_id", "size") == {
        (n, len(generate_text(n, 90).encode())): 1 for n in range(50)
    }
    assert (
        len(materialized_columns) == 1
        and "payload" not in materialized_columns[0] + actual.columns
    )


def make_segmented_record(
    record_id: str, block: bytes, total: int | None = None
) -> list[bytes]:
    """Build a synthetic WARC record split into three segments."""
    first_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation_fields = {
        "WARC-Type": "continuation",
        "warc-segment-origin-id": record_id,
    }
    last_fields = continuation_fields | {
        "WARC-Segment-Total-Length": total or len(block)
    }
    segments = zip(
        (first_fields, continuation_fields, last_fields),
        (block[:9], block[9:-7], block[-7:]),
    )
    return [
        format_record(fields | {"WARC-Segment-Number": segment_number}, segment_block)
        for segment_number, (fields, segment_block) in enumerate(segments, 1)
    ]


def test_reassembles_out_of_order_segments_and_reports_errors(spark, tmp_path):
    message = warc_format.HTTP_RESPONSE_HEADER + encode_chunked(b"the whole payload", 4)
    wrong_digest = warc_format.compute_payload_digest(b"a")
    wrong_digest_fields = {
        "WARC-Record-ID": "digest",
        "WARC-Payload-Digest": wrong_digest,
    }
    records = [
        *make_segmented_record("twice", message) * 2,
        *make_segmented_record("gap", message)[::2],
        *make_segmented_record("no start", message)[1:],
        *make_segmented_record("no end", message)[:2],
        *make_segmented_record("length", message, total=5),
        *make_segmented_record("conflict", message),
        make_segmented_record("conflict", message.replace(b"html", b"HTML"))[1],
        *make_segmented_record("framing", message[:-9]),
        *make_segmented_record(
            "plain", b"HTTP/1.0 200 OK\nServer: made\n up\n\nnot chunked"
        ),
        format_record(wrong_digest_fields, b"b"),
        format_record(
            {"WARC-Type": "warcinfo", "WARC-Record-ID": "info"}, b"software: none"
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "cut.warc").write_bytes(format_record({}, b"a long block")[:-9])

    rows = read_archives(spark, str(tmp_path)).collect()
    actual = {row.record_id: row.problem or bytes(row.payload) for row in rows}
    assert len(rows) == len(actual) and actual.pop(None).startswith(
        "truncated record in "
    )
    assert actual == {
        "twice": b"the whole payload",
        "plain": b"not chunked",
        "info": b"software: none",
        **dict.fromkeys(["gap", "no start", "no end"], "missing segments"),
        "length": "wrong total length",
        "conflict": "conflicting segments",
        "framing": "broken chunked framing",
        "digest": "wrong payload digest",
    }


def test_orphaned_revisit_has_null_payload(spark, tmp_path):
    write_archives(
        spark.createDataFrame(PAGES[:2], PAGES_SCHEMA), str(tmp_path / "out")
    )
    revisits = read_archives(spark, str(tmp_path / "out")).where(
        "record_type = 'revisit'"
    )
    actual = row_counts(resolve_revisits(revisits), "page_id", "payload", "refers_to")
    assert actual == {(1, None, None): 1}


def test_empty_input_writes_empty_archives(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    actual = queries.archived_pages(spark, medium_dir)
    assert_matches_sql(actual, medium_dir, queries_sql.ARCHIVED_PAGES)
