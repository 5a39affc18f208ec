import gzip
import re
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from platewatch.llm import queries
from platewatch.llm.warc_records import pack_record
from platewatch.llm.warc_sink import write_warc
from platewatch.llm.warc_source import read_warc
from platewatch.session import BROADCAST_ROWS, SEGMENT_ROWS
from tests.llm.corpus import (
    make_arrow_table,
    assert_rows,
    write_data_dir,
    load_rows,
    generate_text,
)
from tests.support import configured, get_physical_plan, values

# Synthetic third-party output, including a folded header and a block that looks like a record.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 9\r\n\r\ntool: old\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: http://a.example/x\r\n"
    b"Note: one\r\n two\r\n"
    b"Content-Length: 14\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://b.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 21\r\n\r\n"
    b"HTTP/1.0 404 No\r\n\r\nhi\r\n\r\n",
]


def make_pages_table(pages):
    return make_arrow_table(pages, page_id="int64", url="string", html="string")


@pytest.mark.parametrize("settings", [{}, {BROADCAST_ROWS: 0, SEGMENT_ROWS: 20}])
def test_round_trip_preserves_pages(spark, tmp_path, data_dir, settings):
    pages = [
        *load_rows(data_dir, "pages", "page_id", "url", "html"),
        *((2000 - n, f"http://copies.example/{n}", "<p>é😀</p>") for n in range(150)),
        (3001, None, None),
        (3000, "http://a.example/\r\nWARC-Type: revisit", ""),
        (3002, "http://é.example/a b", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
        (3003, "", generate_text(100_000, "long")),
        *[(3004, "http://twice.example/", "twice")] * 2,
        (None, "http://no-id.example/", "twice"),
        (None, None, "once"),
    ]

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in pages
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = min(matching_ids, default=None)
        record_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        return (
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *record_fields,
        )

    with configured(spark, settings):
        result = queries.warc_round_trip(
            spark, write_data_dir(tmp_path, pages=make_pages_table(pages))
        )
    assert_rows(result, [make_expected_row(*page) for page in pages])


def test_writes_standard_gzip_and_ignores_unlisted_archives(spark, tmp_path):
    pages_df = spark.createDataFrame(
        make_pages_table([(n, f"http://a.example/{n}", "hi") for n in (1, 2)])
    )
    archive_dir = tmp_path / "archives"
    fetched_at = datetime(2025, 1, 2, tzinfo=UTC)
    write_warc(
        pages_df.coalesce(1), str(archive_dir), archive_bytes=1, fetched_at=fetched_at
    )
    response, revisit = sorted(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.gz")
    )
    assert b"WARC-Date: 2025-01-02T00:00:00Z\r\n" in response
    assert response.endswith(b"\r\nhi\r\n\r\n")
    assert b"WARC-Refers-To: " + re.search(rb"<urn:uuid:.*>", response)[0] in revisit

    (archive_dir / "left-by-a-lost-task.warc.gz").write_bytes(gzip.compress(response))
    records_df = read_warc(spark, str(archive_dir))
    assert records_df.filter("record_type = 'revisit'").count() == 1
    assert values(records_df, "record_type", "payload", by="record_type") == [
        ("response", b"hi"),
        ("revisit", b""),
    ]
    write_warc(pages_df, str(tmp_path / "small"), min_revisit_bytes=3)
    assert_rows(
        read_warc(spark, str(tmp_path / "small")).select("record_type"),
        [["response"]] * 2,
    )


def test_header_predicate_pushdown_matches_sql_semantics(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    unfiltered_df = spark.createDataFrame(read_warc(spark, str(tmp_path)).toArrow())
    assert_rows(
        unfiltered_df.selectExpr("headers.note", "http_status", "payload"),
        2
        * [
            (None, None, b"tool: old"),
            ("one two", None, b"\r\n\r\nWARC/1.0\r\n"),
            (None, 404, b"hi"),
        ],
    )
    for predicate in (
        "record_type IN ('resource', 'response') AND content_length > 14",
        "target_uri NOT LIKE 'http://a.%' AND file LIKE '%.gz'",
        "NOT target_uri <=> 'http://b.example/' AND content_type IS NULL",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), predicate).select(
            "file", "offset"
        )
        assert "Filter (" not in get_physical_plan(pushdown_df)
        assert_rows(
            pushdown_df,
            unfiltered_df.filter(predicate).select("file", "offset").collect(),
        )


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        pack_record({"WARC-Type": "resource"}, generate_text(5000, 1).encode())
    )
    # Corrupt the payload so that any attempt to decompress it fails.
    corrupt_record[-2000:-8] = b"\xff" * 1992
    archive = tmp_path / "one.warc.gz"
    archive.write_bytes(
        corrupt_record + pack_record({"WARC-Type": "metadata"}, b"fine")
    )
    metadata_df = read_warc(spark, str(archive), "record_type = 'metadata'")
    assert_rows(
        metadata_df.select("offset", "payload"), [(len(corrupt_record), b"fine")]
    )
    assert_rows(
        read_warc(spark, str(archive), payloads=False).select("payload"), [[None]] * 2
    )
    with pytest.raises(PythonException, match="one.warc.gz is damaged"):
        read_warc(spark, str(archive)).collect()
