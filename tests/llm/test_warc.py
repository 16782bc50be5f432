"""Tests for WARC files and WAT/WET derivatives. All records, pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import uuid

import pytest

from bistrolake.llm.warc_derivatives import derive_records, publish_derivatives
from bistrolake.llm.warc_files import HEADERS_SCHEMA, read_warc, write_warc
from bistrolake.llm.web_response import describe_response
from tests.llm.corpus import records, with_conflicting_columns
from tests.support import assert_rows, assert_results_equal

RECORD_SCHEMA = f"headers {HEADERS_SCHEMA}, block binary"
PAGE = (
    b"<!DOCTYPE html><html><head><title>Soup &amp; bread</title><style>p{}</style>"
    b"<script>x = '</p>';</script></head><body><!-- <a href='/hidden'> -->"
    b"<p title='a > b'>Caf\xc3\xa9  <b>open</b>\nlate<br>1 < 2 &lt;p&gt;</p>"
    b'<A data-href="no" HREF="/menu?a=1&amp;b=2&copy=3">Menu</A></body></html>'
)


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def warc_record(block: bytes, *headers: str) -> bytes:
    lines = ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def as_dict(headers: list[dict]) -> dict:
    return {header["name"]: header["value"] for header in headers}


def test_published_derivatives_are_linked_and_preserve_headers_and_digests(
    spark, tmp_path
):
    block = http_response(PAGE, "Content-Type: text/html", "Vary: a", "Vary: b")
    source_headers = [
        "warc-type: response",
        "WARC-Record-ID: <urn:test:1>",
        "WARC-Date: 2025-01-02T03:04:05Z",
        "WARC-Target-URI: https://example.com/",
        f"WARC-Payload-Digest: {sha1(PAGE)}",
    ]
    members = [
        warc_record(b"GET /", "WARC-Type: request"),
        warc_record(block, *source_headers, "X-Note: a", "\tb"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    write_summary = publish_derivatives(spark, f"{tmp_path}/*.gz", f"{tmp_path}/out")
    assert [row["n_records"] for row in records(write_summary)] == [1, 1]

    published = (read_warc(spark, f"{tmp_path}/out/{kind}") for kind in ("wat", "wet"))
    (wat_record,), (wet_record,) = map(records, published)
    for derived, kind in ((wat_record, "metadata"), (wet_record, "conversion")):
        assert as_dict(derived["headers"]).items() >= {
            ("WARC-Type", kind),
            ("WARC-Refers-To", "<urn:test:1>"),
            ("WARC-Date", "2025-01-02T03:04:05Z"),
            ("WARC-Target-URI", "https://example.com/"),
            ("WARC-Source-Payload-Digest", sha1(PAGE)),
            ("WARC-Block-Digest", sha1(derived["block"])),
        }
    metadata_id = as_dict(wat_record["headers"])["WARC-Record-ID"]
    assert uuid.UUID(metadata_id.strip("<>")).version == 5
    assert as_dict(wet_record["headers"])["WARC-Concurrent-To"] == metadata_id
    assert (
        wet_record["block"].decode() == "Soup & bread\nCafé open late\n1 < 2 <p>\nMenu"
    )

    metadata = json.loads(wat_record["block"])
    preserved_headers = [
        f"{header['name']}: {header['value']}"
        for header in metadata.pop("warc_headers")
    ]
    assert preserved_headers == [
        *source_headers,
        "X-Note: a b",
        f"Content-Length: {len(block)}",
    ]
    assert [header["value"] for header in metadata.pop("http_headers")] == [
        "text/html",
        "a",
        "b",
    ]
    assert metadata == {
        "block_digest": sha1(block),
        "payload_digest": sha1(PAGE),
        "payload_length": len(PAGE),
        "http_status": 200,
        "title": "Soup & bread",
        "links": ["/menu?a=1&b=2&copy=3"],
    }


def test_edge_case_responses(spark):
    def make_response(uri: str, block: bytes | None, *extra_headers: tuple) -> tuple:
        return [
            ("WARC-Type", "response"),
            ("WARC-Target-URI", uri),
            (None, None),
            *extra_headers,
        ], block

    long_text = "word " * 600_000
    input_rows = [
        (None, http_response(PAGE)),
        make_response("no block", None),
        make_response("not http", b"\xff\x00"),
        make_response("image", http_response(b"\x89PNG", "Content-Type: image/png")),
        *[make_response("empty", http_response(b""))] * 2,
        make_response(
            "long",
            http_response(long_text.encode()),
            ("WARC-Payload-Digest", "md5:other"),
        ),
        make_response(
            "altered", http_response(b"new"), ("WARC-Payload-Digest", sha1(b"old"))
        ),
    ]
    input_df = with_conflicting_columns(
        spark.createDataFrame(input_rows, RECORD_SCHEMA), "http", "warc_type"
    )
    derived = derive_records(input_df)
    assert_rows(
        derived.filter("warc_type = 'metadata'").select("target_uri", "source_intact"),
        [
            (uri, uri != "altered")
            for uri in ("not http", "image", "empty", "empty", "long", "altered")
        ],
    )
    assert_rows(
        derived.filter("warc_type = 'conversion'").selectExpr(
            "target_uri", "string(block)"
        ),
        [("empty", ""), ("empty", ""), ("long", long_text.strip()), ("altered", "new")],
    )
    id_counts = derived.selectExpr(
        "count(DISTINCT refers_to)", "count(DISTINCT record_id)"
    )
    assert_rows(id_counts, [(5, 8)])


def test_round_trip_preserves_records(spark, tmp_path):
    blocks = [
        b"",
        bytes(range(256)),
        warc_record(b"a record inside a record"),
        b"x" * 5_000_000,
    ]
    input_rows = [
        ([("Content-Length", str(len(b))), ("X", "é"), ("X", "a: b")], b)
        for b in blocks
    ]
    input_df = spark.createDataFrame(
        [*input_rows, (None, b"x"), ([], None)], RECORD_SCHEMA
    )
    write_warc(input_df, f"{tmp_path}/out")
    assert_results_equal(
        read_warc(spark, f"{tmp_path}/out").select("headers", "block"),
        input_df.dropna(),
    )
    with pytest.raises(FileExistsError):
        write_warc(input_df, f"{tmp_path}/out")


def test_corrupt_records_are_reported_and_skipped(spark, tmp_path):
    valid_record = warc_record(b"good")
    (tmp_path / "a.warc").write_bytes(
        b"noise\nnoise\n"
        + valid_record
        + b"WARC/1.0\r\nX: y\r\n\r\nlost\r\n"
        + valid_record
        + valid_record[:-6]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:15]
    )
    assert_rows(
        read_warc(spark, str(tmp_path)).selectExpr(
            "path LIKE '%gz'", "record_no", "block", "error"
        ),
        [
            (False, 0, None, "bytes outside a record"),
            (False, 1, b"good", None),
            (False, 2, None, "no content length"),
            (False, 3, b"good", None),
            (False, 4, None, "record cut off"),
            (True, 0, b"good", None),
            (True, 1, None, "broken compression"),
        ],
    )


def test_empty_archive(spark, tmp_path):
    write_warc(spark.createDataFrame([], RECORD_SCHEMA), f"{tmp_path}/in")
    assert (
        records(publish_derivatives(spark, f"{tmp_path}/in", f"{tmp_path}/out")) == []
    )


@pytest.mark.parametrize(
    ("block", "text"),
    [
        (
            http_response(
                b"3\r\n<p>\r\n2;x=y\r\nhi\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "hi",
        ),
        (http_response(gzip.compress(b"<p>hi"), "Content-Encoding: gzip"), "hi"),
        (http_response(b"\xff\xff", "Content-Encoding: br"), None),
        (
            http_response(b"caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
            "café",
        ),
        (http_response(b"<meta charset='cp1252'>\x80"), "€"),
        (http_response(b"\xff", "Content-Type: text/html; charset=nonsense"), "�"),
        (http_response(b" <b>as is", "Content-Type: text/plain"), " <b>as is"),
        (http_response(b"seen<script>never closed"), "seen"),
        (b"HTTP/1.0 204", ""),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_payload_encodings(block, text):
    assert describe_response(block).get("text") == text


@pytest.mark.parametrize(
    "fragment", [b"<a ", b"<!--", b"<p '", b"<title ", b"<script ", b"' "]
)
def test_malformed_html_parses_in_linear_time(fragment):
    start_time = time.process_time()
    describe_response(http_response(b"<a " + fragment * 200_000))
    assert time.process_time() - start_time < 5
