"""Test WARC and HTML parsing on synthetic archives and pages, some of them deliberately corrupted."""

import base64
import gzip
import hashlib
import json
from html.parser import HTMLParser

import pytest

from hashmark.llm.html_text import INLINE_TAGS, LINK_TAGS, parse_page
from hashmark.llm.warc import derive_records, read_archives, write_archives
from tests.support import make_df, run_sql

PAGE = (
    "<html><head><title>Tea &amp; cake</title><script>var p = '</p>';</script></head><body><!-- <a href=no> -->"
    "<h1>Café</h1><p>One <b>bo</b>ld   line.<br>Next <a class=x href='/a?x=1&amp;y=2'>link</a></p></body></html>"
)
PAGE_TEXT = "Tea & cake\nCafé\nOne bold line.\nNext link"


def digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(
    name,
    body,
    http_headers="Content-Type: text/html; charset=utf-8",
    warc_type="response",
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Target-URI: http://site.test/{name}\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Block-Digest: {digest(block)}\r\nWARC-Payload-Digest: {digest(body)}\r\nContent-Length: {len(block)}"
    )
    return header.encode() + b"\r\n\r\n" + block


def parse_records(spark, records):
    return derive_records(
        make_df(spark, [(record,) for record in records], record="binary")
    )


def test_derived_records_reference_source_response_and_preserve_headers_and_digests(
    spark,
):
    rows = {
        row.warc_type: row
        for row in parse_records(
            spark, [make_warc_record("a", PAGE.encode())]
        ).collect()
    }
    assert rows["conversion"].content == PAGE_TEXT
    metadata = json.loads(rows["metadata"].content)
    assert (metadata["title"], metadata["links"]) == (
        "Tea & cake",
        [{"tag": "a", "url": "/a?x=1&y=2"}],
    )
    assert ["WARC-Payload-Digest", digest(PAGE.encode())] in metadata["warc_headers"]
    assert metadata["http_headers"] == [["Content-Type", "text/html; charset=utf-8"]]
    assert rows["metadata"].record_id != rows["conversion"].record_id
    for row in rows.values():
        header, _, block = bytes(row.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (row.problem, row.source_payload_digest) == (None, digest(PAGE.encode()))
        assert (fields["WARC-Refers-To"], fields["WARC-Date"]) == (
            "<urn:test:a>",
            "2020-01-02T03:04:05Z",
        )
        assert (fields["WARC-Block-Digest"], fields["Content-Length"]) == (
            digest(block),
            str(len(block)),
        )


def test_decodes_payloads_and_flags_corrupt_records(spark):
    compressed = gzip.compress(b"<p>packed</p>")
    chunked = b"%x\r\n%s\r\n0\r\n\r\n" % (len(compressed), compressed)
    records = [
        make_warc_record(
            "latin",
            "<p>é</p>".encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        make_warc_record(
            "chunked", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        make_warc_record(
            "plain", b"a <b>  c", "Content-Type: text/plain; charset=nonsense"
        ),
        make_warc_record("image", b"\x89PNG", "Content-Type: image/png"),
        make_warc_record("empty", b""),
        make_warc_record("broken", b"not gzip", "Content-Encoding: gzip"),
        make_warc_record("cut", b"<p>cut short</p>")[:-9],
        make_warc_record("changed", b"<p>old</p>").replace(b"old", b"new"),
        make_warc_record("asked", b"", warc_type="request"),
        None,
        b"\xff\xfe junk",
    ]
    rows = parse_records(spark, records).collect()
    get_name = lambda row: row.target_uri.rpartition("/")[2]
    texts = {
        get_name(row): row.content for row in rows if row.warc_type == "conversion"
    }
    assert texts == dict(
        latin="é",
        chunked="packed",
        plain="a <b>  c",
        empty="",
        cut="cut",
        changed="new",
    )
    errors = {
        get_name(row): row.problem
        for row in rows
        if row.warc_type == "metadata" and row.problem
    }
    assert errors == {
        "broken": "undecodable",
        "cut": "truncated",
        "changed": "digest_mismatch",
    }
    assert sum(row.problem == "unreadable" for row in rows) == 2
    assert len(rows) == 8 + 6 + 2


def test_handles_duplicate_records_extra_columns_and_empty_input(spark):
    record = make_warc_record("long", b"<p>word " * 200_000)
    duplicates_df = make_df(
        spark,
        [(record, "x", "y")] * 2,
        record="binary",
        content="string",
        header="string",
    )
    counts = derive_records(duplicates_df).groupBy("record_id", "record").count()
    assert [row["count"] for row in counts.collect()] == [2, 2]
    assert parse_records(spark, []).count() == 0


def test_archives_round_trip_byte_for_byte(spark, tmp_path):
    records = [
        make_warc_record(f"r{i}", bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n" * i)
        for i in range(5)
    ]
    write_archives(
        make_df(spark, [(r,) for r in records], record="binary"),
        str(tmp_path / "written"),
    )
    assert (
        sorted(
            bytes(row.record)
            for row in read_archives(spark, str(tmp_path / "written")).collect()
        )
        == records
    )

    gzip_members = b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    (tmp_path / "cut.warc.gz").write_bytes(gzip_members[:-40])
    rows = derive_records(read_archives(spark, str(tmp_path / "cut.warc.gz"))).collect()
    assert [row.problem for row in rows] == [None] * 8 + ["unreadable"]


def test_handles_lf_line_endings_late_charset_and_decompression_limit(spark):
    late_charset_html = (
        f"<head><!--{' ' * 5000}--><meta charset=iso-8859-1></head>é".encode("latin-1")
    )
    block = b"HTTP/1.1 200 OK\nContent-Type: text/html\n\n<p>bare</p>"
    header = (
        b"WARC/1.0\nWARC-Type: response\nWARC-Record-ID: <urn:test:bare>\nContent-Length: %d\n\n"
        % len(block)
    )
    make_gzip_record = lambda n: make_warc_record(
        n, gzip.compress(b"x" * n), "Content-Encoding: gzip"
    )
    records = [
        header + block,
        make_warc_record("late", late_charset_html, "Content-Type: text/html"),
        make_gzip_record(9),
        make_gzip_record(10),
    ]
    rows = derive_records(
        make_df(spark, [(record,) for record in records], record="binary"),
        max_inflated_bytes=9,
    ).collect()
    assert [row.content for row in rows if row.warc_type == "conversion"] == [
        "bare",
        "é",
        "x" * 9,
    ]
    assert [row.problem for row in rows if row.warc_type == "metadata"] == [
        None,
        None,
        None,
        "too_large",
    ]


class ReferenceHtmlParser(HTMLParser):
    """Extract a page's text lines and links using the standard library's HTML parser."""

    def __init__(self, markup):
        super().__init__()
        self.lines = [""]
        self.links = []
        self.hidden = None
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.hidden = self.hidden or (
            tag if tag in ("script", "style", "noscript", "template") else None
        )
        if not self.hidden:
            self.lines += [] if tag in INLINE_TAGS else [""]
            self.links += [
                url
                for name, url in attributes
                if tag in LINK_TAGS and name in ("href", "src")
            ][:1]

    def handle_endtag(self, tag):
        self.lines += [] if self.hidden or tag in INLINE_TAGS else [""]
        self.hidden = None if tag == self.hidden else self.hidden

    def handle_data(self, data):
        self.lines[-1] += "" if self.hidden else data


def test_text_and_links_match_stdlib_parser(medium_dir):
    edge_cases = [
        "<style-guide>shown</style-guide><template-card>too</template-card>",
        '<script src="x"/><p>after</p>',
        """<a title="x > y href='/no'" href="/z">link</a> <img alt='<!--' src=i.png> 1 < 2""",
    ]
    for markup in [
        PAGE,
        *edge_cases,
        *(html for (html,) in run_sql(medium_dir, "SELECT html FROM pages")),
    ]:
        page, reference = parse_page(markup), ReferenceHtmlParser(markup)
        assert page.text == "\n".join(
            " ".join(line.split()) for line in reference.lines if line.split()
        )
        assert [link["url"] for link in page.links] == reference.links


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<!--",
        "<script>",
        "<a href='",
        "&#1",
        "<a  href",
        "</script ",
        '<a " a="',
        "<script ",
    ],
)
def test_malformed_markup_is_parsed_in_linear_time(piece):
    assert parse_page(f"<p>kept</p>{piece * 100_000}>").text.startswith("kept")
