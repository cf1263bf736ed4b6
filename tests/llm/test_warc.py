"""Round-trip tests for WARC archives and their capture index."""

import gzip
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tablecraft.llm import queries, queries_sql
from tablecraft.llm.capture_index import IndexReader, write_index
from tablecraft.llm.task_files import SharedFolder
from tablecraft.llm.urls import extract_host, url_key
from tablecraft.llm.warc import ArchiveLayout, WebArchive
from tablecraft.llm.warc_records import CorruptRecordError, decode_record, encode_record
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

CAPTURED_AT = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)


@pytest.fixture
def archive(spark, table, tmp_path):
    def write_archive(rows, **layout_options):
        web_archive = WebArchive(spark, str(tmp_path / "web archive"))
        pages_df = with_conflicting_columns(table(rows, PAGE_SCHEMA).coalesce(3))
        web_archive.write(pages_df, CAPTURED_AT, ArchiveLayout(**layout_options))
        return web_archive

    return write_archive


def test_url_key_uses_reversed_host(table):
    expected = [
        (
            "HTTPS://user@WWW.Example.com:443/A b",
            "www.example.com",
            "com,example)/a%20b",
        ),
        ("//example.com?y=2&x=1#top", "example.com", "com,example)/?x=1&y=2"),
        ("http://blog.example.com:8080", "blog.example.com", "com,example,blog:8080)/"),
        ("example.org/a@b", "example.org", "org,example)/a@b"),
        ("", None, ")/"),
        (None, None, ")/"),
    ]
    urls_df = table([row[:1] for row in expected], "url string")
    assert_rows(urls_df.select("url", extract_host("url"), url_key("url")), expected)


@pytest.mark.usefixtures("joining", "slicing")
def test_round_trip_preserves_all_payloads(archive, table):
    urls = [
        None,
        "",
        "http://hot.example/",
        "http://é.example/a\r\nb",
        "http://hot.example/?",
    ]
    # The last payload is crafted to look like a WARC record boundary.
    payloads = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 40) for n in range(22)),
        "\r\n\r\nWARC/1.1\r\n",
    ]
    rows = [
        (n - 5, urls[n % 5] if n % 2 else f"//{n}.example", payloads[n % 31])
        for n in range(90)
    ]
    web_archive = archive(rows, file_bytes=3000, block_lines=4)

    last_ids = {html or "": page_id for page_id, _, html in rows}
    expected = [
        (
            (capture_id, "response", None, html)
            if last_ids[html] == capture_id
            else (capture_id, "revisit", last_ids[html], html)
        )
        for capture_id, html in ((page_id, html or "") for page_id, _, html in rows)
    ]
    result_df = web_archive.fetch(table(rows, PAGE_SCHEMA))
    payload_text = F.col("payload").cast("string")
    assert_rows(
        result_df.select("page_id", "record_type", "refers_to", payload_text), expected
    )


def test_output_files_follow_warc_format(archive, tmp_path):
    archive([(1, "http://a.example/", "<p>é"), (2, "http://b.example/", "<p>é")])
    files = list(tmp_path.glob("web archive/records/*"))
    stream = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    records = {}
    while stream:
        header, _, rest = stream.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert header.startswith(b"WARC/1.1\r\n") and rest[length:].startswith(
            b"\r\n\r\n"
        )
        records[fields["WARC-Type"]] = {**fields, "block": rest[:length]}
        stream = rest[length + 4 :]
    response = records["response"]
    revisit = records["revisit"]
    assert response["block"] == revisit["block"] + "<p>é".encode()
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example/"
    assert response["WARC-Date"] == "2020-01-02T03:04:05Z"


def test_fetch_returns_all_captures_and_small_payloads_are_not_deduplicated(
    archive, table
):
    rows = [(n, f"http://a.example/{'' if n < 9 else n}", "tiny") for n in range(14)]
    web_archive = archive(rows, block_lines=2, min_revisit_bytes=5)
    requests_df = table(
        [("https://WWW.a.example",), ("http://absent.example/",)], "url string"
    )
    result_df = web_archive.fetch(requests_df).select("page_id", "record_type")
    assert_rows(result_df, [(n, "response") for n in range(9)])


@pytest.mark.usefixtures("slicing")
def test_index_lookup_reads_one_directory_and_one_block(spark, tmp_path, monkeypatch):
    lines_df = spark.range(5000).selectExpr("format_string('key%05d x', id) AS line")
    parts = sorted(map(tuple, write_index(lines_df, f"file:{tmp_path}", 50).collect()))
    folder = SharedFolder(f"file:{tmp_path}")
    read_calls = []
    original_read = folder.read
    monkeypatch.setattr(
        folder, "read", lambda *args: read_calls.append(args) or original_read(*args)
    )
    assert next(IndexReader(folder, parts).starting_with("key03333 ")) == "key03333 x"
    assert len(read_calls) == 2
    assert len(list(IndexReader(folder, parts).starting_with("key0"))) == 5000


def test_write_deduplicates_by_page_id_and_rejects_overwrite(archive, table):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z")]
    result_df = archive(rows).fetch(table([("a",)], "url string"))
    assert_rows(result_df.select("page_id", "payload"), [(1, b"y")])
    with pytest.raises(FileExistsError):
        archive(rows)


def test_fetch_from_empty_archive_returns_no_rows(archive, table):
    assert archive([]).fetch(table([("a",)], "url string")).isEmpty()


def test_decode_raises_on_corrupt_record():
    # Both records are corrupted on purpose for the test.
    record = encode_record(
        1, "http://a.example/", b"payload", "2020-01-02T03:04:05Z", None
    )
    for corrupt_record in (record[:-3], gzip.compress(gzip.decompress(record)[:-6])):
        with pytest.raises(CorruptRecordError):
            decode_record(corrupt_record)


def test_archived_pages_matches_sql(spark, data_folder):
    rows = [(n, f"http://a.example/{n % 7}", EDGE_CASE_TEXTS[n % 8]) for n in range(20)]
    input_dir = data_folder("pages", rows, PAGE_SCHEMA)
    assert_matches_sql(
        queries.archived_pages(spark, input_dir), queries_sql.ARCHIVED_PAGES, input_dir
    )
