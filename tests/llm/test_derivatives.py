import base64
import gzip
import hashlib
import json
import time

import pytest

from tests.llm.corpora import documents
from wardflow.llm.derivatives import derive_records
from wardflow.llm.warc import Record, headers_to_dict, read_warc, write_warc
from wardflow.llm.web_pages import parse_html, read_page

SAMPLE_HTML = """<!DOCTYPE html><title>Caf&eacute;</title><style>p{}</style><script>var t="</p>";</script><!-- <p>ad -->
<p title="a > b">One <b>bo</b>ld
line<br>1 < 2 &amp;lt; <a class=x href='/next?a=1&amp;b'>more</a><img src=pic.png>"""


def sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_response(
    record_id,
    body,
    http_headers="Content-Type: text/html",
    warc_type="response",
    payload_digest=None,
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://example.com/{record_id}\r\n"
        f"WARC-Payload-Digest: {payload_digest or sha1_digest(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def table(spark, records):
    return documents(spark, [(record,) for record in records], "record binary")


def test_derived_records_reference_response_and_preserve_content(spark):
    response = make_warc_response(
        1, SAMPLE_HTML.encode(), "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n  c"
    )
    rows = {
        row.warc_type: row for row in derive_records(table(spark, [response])).collect()
    }
    metadata, conversion = (
        Record.parse(rows[warc_type].record) for warc_type in ("metadata", "conversion")
    )
    for row, record in ((rows["metadata"], metadata), (rows["conversion"], conversion)):
        headers = headers_to_dict(record.headers)
        assert headers["warc-refers-to"] == row.refers_to == "<urn:test:1>"
        assert headers["warc-target-uri"] == row.target_uri == "http://example.com/1"
        assert headers["warc-date"] == "2024-05-06T07:08:09Z"
        assert (
            headers["warc-block-digest"]
            == row.block_digest
            == sha1_digest(record.block)
        )
        assert (row.payload_digest, row.fault) == (
            sha1_digest(SAMPLE_HTML.encode()),
            None,
        )
    assert (
        headers_to_dict(metadata.headers)["warc-concurrent-to"]
        == rows["conversion"].record_id
        != rows["metadata"].record_id
    )
    assert conversion.block.decode() == "Café\nOne bold line\n1 < 2 &lt; more"

    envelope = json.loads(metadata.block)
    assert list(map(tuple, envelope["warc_headers"])) == Record.parse(response).headers
    assert envelope["http"]["headers"][1:] == [["Vary", "a"], ["Vary", "b, c"]]
    assert envelope["page"] == {
        "title": "Café",
        "links": [{"tag": "a", "url": "/next?a=1&b"}, {"tag": "img", "url": "pic.png"}],
    }


def test_handles_edge_case_records(spark):
    # The malformed records are deliberately corrupted for this test.
    records = [
        *[make_warc_response(1, b"")] * 2,
        make_warc_response(2, b"<p>long " * 200_000),
        make_warc_response(3, b"\x89PNG", "Content-Type: image/png"),
        make_warc_response(4, b"x", warc_type="request"),
        make_warc_response(5, b"changed", payload_digest=sha1_digest(b"original")),
        make_warc_response(6, b"not gzip", "Content-Encoding: gzip"),
        make_warc_response(7, b"cut off")[:-3],
        b"nonsense",
        None,
    ]
    rows = derive_records(table(spark, records)).collect()
    actual = [
        (row.refers_to[-2], row.warc_type[0], bool(row.fault))
        for row in rows
        if row.record
    ]
    assert sorted(actual) == [
        *[("1", "c", False)] * 2,
        *[("1", "m", False)] * 2,
        *[("2", "c", False), ("2", "m", False), ("3", "m", False)],
        *[("5", "c", True), ("5", "m", True), ("6", "m", True)],
    ]
    assert sum(row.record is None and bool(row.fault) for row in rows) == 3
    texts = {
        row.refers_to[-2]: Record.parse(row.record).block
        for row in rows
        if row.warc_type == "conversion"
    }
    assert texts["1"] == b"" and texts["2"].count(b"long") == 200_000
    assert derive_records(table(spark, [])).collect() == []


def test_warc_round_trip_is_lossless(spark, output, tmp_path):
    records = [
        make_warc_response(i, bytes(range(256)) * i + b"\r\n\r\nWARC/1.0\r\n")
        for i in range(20)
    ]
    write_warc(table(spark, [*records, None]), output)
    assert sorted(row.record for row in read_warc(spark, output).collect()) == sorted(
        records
    )

    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    )
    assert [
        row.record
        for row in read_warc(spark, str(tmp_path / "members.warc.gz")).collect()
    ] == records


def test_decodes_transfer_and_character_encodings():
    gzipped = gzip.compress("<meta charset=iso-8859-1><p>Größe".encode("latin-1"))
    chunked = (
        b"5\r\n"
        + gzipped[:5]
        + b"\r\n%x;x\r\n" % len(gzipped[5:])
        + gzipped[5:]
        + b"\r\n0\r\n\r\n"
    )
    assert (
        read_page(
            chunked, {"transfer-encoding": "chunked", "content-encoding": "gzip"}
        ).text
        == "Größe"
    )
    assert (
        read_page(
            b"a <b> \xff", {"content-type": "text/plain; charset=unheard-of"}
        ).text
        == "a <b> �"
    )


@pytest.mark.parametrize(
    "fragment", ["<script>", "<!--", "<a ", '<p a="', "<title", "<", "&#", " href"]
)
def test_parses_malformed_html_in_linear_time(fragment):
    start_time = time.process_time()
    parse_html("<a" + fragment * 100_000)
    assert time.process_time() - start_time < 3
