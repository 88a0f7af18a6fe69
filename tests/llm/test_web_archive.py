"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import gzip
import io
import random
import uuid
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.odd_tables import write_part
from tests.support import assert_same_rows, sql_rows
from tidegauge.llm import queries, queries_sql
from tidegauge.llm.warc_records import RecordReader, encode_record
from tidegauge.llm.warc_source import SCHEMA, WarcDataSource, WarcReader, WarcWriter
from tidegauge.llm.web_archive import archive_pages, read_pages, read_warc

PAGES_SCHEMA = "page_id long, url string, html string"
RNG = random.Random(1)
NESTED_RECORD = (
    b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
)
BLOCKS = [b"", RNG.randbytes(200_000), NESTED_RECORD, b"\r\n" * 3000, b"last"]
MEMBERS = [
    encode_record(
        {
            "WARC-Type": "resource" if page_id % 2 == 0 else "metadata",
            "WARC-Page-ID": page_id,
        },
        block,
    )
    for page_id, block in enumerate(BLOCKS)
]
PLAIN = gzip.decompress(b"".join(MEMBERS))
LAYOUTS = {
    "sized members": b"".join(MEMBERS),
    "other members": b"".join(
        gzip.compress(gzip.decompress(member)) for member in MEMBERS
    ),
    "one member": gzip.compress(PLAIN),
    "plain": PLAIN,
}
HTML = [
    *["é" * 500] * 4,
    *["x" * 999] * 2,
    *[random_text(RNG, 300)] * 40,
    NESTED_RECORD.decode() * 30,
    *EDGE_CASE_TEXTS * 2,
]
URLS = [
    None,
    "",
    "http://example.org/a b\r\nWARC-Type: forged",
    *(f"http://example.org/é/{i}" for i in range(99)),
]


def read(content, page_ids):
    reader = RecordReader(io.BufferedReader(io.BytesIO(content)))
    return [
        reader.block() for header in reader if int(header["warc-page-id"]) in page_ids
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_selected_records_and_detects_truncation(layout):
    for page_ids in ([], [0, 1, 2, 3, 4], [0, 2, 4], [1, 3]):
        assert read(LAYOUTS[layout], page_ids) == [
            BLOCKS[page_id] for page_id in page_ids
        ]
        for size in (30, 100_000):
            with pytest.raises(ValueError):
                read(LAYOUTS[layout][:size], page_ids)


def test_unfolds_header_lines_and_rejects_non_warc_input():
    content = b"WARC/1.0\r\nwarc-type:  warcinfo\r\nNote: one\r\n\ttwo\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    (header,) = RecordReader(io.BufferedReader(io.BytesIO(content)))
    assert header == {"warc-type": "warcinfo", "note": "one two", "content-length": "0"}
    assert read(b"", []) == []
    with pytest.raises(ValueError):
        read(b"<html>\r\n\r\n", [])


def test_splits_http_headers_and_decodes_chunked_payloads(spark, tmp_path):
    plain = "HTTP/1.1 200 OK\r\nServer: x"
    chunked = "HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\nServer: x"
    cases = {
        f"{chunked}\r\n\r\n4;note=1\r\na\r\nb\r\nA\r\n0\r\n\r\n56789\r\n0\r\n\r\n": (
            plain,
            b"a\r\nb0\r\n\r\n56789",
        ),
        f"{chunked}\r\n\r\nffffffffffff\r\ncut off": (
            chunked,
            b"ffffffffffff\r\ncut off",
        ),
        f"{chunked}\r\n\r\n<p>joined before": (chunked, b"<p>joined before"),
        f"{plain}\r\n\r\n1\r\na\r\n0\r\n\r\n": (plain, b"1\r\na\r\n0\r\n\r\n"),
        "HTTP/1.0 200 OK\nServer: x\n\n\na\r\n\r\nb": (
            "HTTP/1.0 200 OK\nServer: x",
            b"\na\r\n\r\nb",
        ),
        plain: (plain, b""),
    }
    records = (
        encode_record({"Content-Type": "application/http"}, message.encode())
        for message in cases
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    assert [
        (row.http_headers, row.payload) for row in read_warc(spark, tmp_path).collect()
    ] == list(cases.values())


def test_bin_packs_files_into_partitions_and_skips_hidden_files(spark, tmp_path):
    (tmp_path / "_pending").mkdir()
    for name, size in {
        "a.warc": 90,
        "b.WARC.gz": 50,
        "c.warc": 40,
        "_pending/d.warc": 1,
        "notes.txt": 1,
    }.items():
        (tmp_path / name).write_bytes(b"x" * size)
    options = {
        "path": f"file://{tmp_path}",
        "maxPartitionBytes": "100",
        "pushFilters": "true",
    }
    reader = WarcReader(StructType.fromDDL(SCHEMA), options)
    names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert names == [["a.warc"], ["b.WARC.gz", "c.warc"]]
    payload_filter = api.IsNotNull(("payload",))
    assert reader.pushFilters(
        [api.Not(api.EqualTo(("record_type",), "revisit")), payload_filter]
    ) == [payload_filter]


def test_filter_pushdown_and_column_pruning_skip_payload_decoding(spark, tmp_path):
    corrupt_member = MEMBERS[1][:5000] + bytes(len(MEMBERS[1]) - 5000)
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join([MEMBERS[0], corrupt_member, *MEMBERS[2:]])
    )
    resources = read_warc(spark, tmp_path, "record_type = 'resource'").collect()
    assert [row.payload for row in resources] == BLOCKS[::2]
    assert read_warc(spark, tmp_path, schema="record_type string").count() == len(
        BLOCKS
    )
    with pytest.raises(Exception, match="not a readable archive"):
        read_warc(spark, tmp_path).collect()


def test_pushed_filters_match_spark_filters_and_do_not_leak_between_queries(
    spark, tmp_path
):
    (tmp_path / "crawl.warc").write_bytes(
        PLAIN + gzip.decompress(encode_record({"WARC-Type": "request"}, b""))
    )
    schema = "record_type string, page_id long, content_length long"
    unfiltered_df = read_warc(spark, tmp_path, schema=schema)
    for condition in (
        "page_id NOT IN (1, 2) AND record_type LIKE 're%'",
        "NOT page_id <=> 2 AND content_length < 1000 AND record_type NOT LIKE '%data'",
        "page_id IS NULL OR content_length >= 6000",
    ):
        assert (
            read_warc(spark, tmp_path, condition, schema).collect()
            == unfiltered_df.filter(condition).collect()
            != []
        )
    assert unfiltered_df.count() == len(BLOCKS) + 1


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    rows = [
        *zip(range(len(HTML)), URLS, HTML),
        (3, URLS[3], HTML[3]),
        (None, None, HTML[0]),
    ]
    archive_pages(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)), tmp_path
    )
    pages = read_pages(spark, tmp_path).collect()
    assert Counter((row.page_id, row.payload) for row in pages) == Counter(
        (i, (h or "").encode()) for i, _, h in rows
    )
    assert {row.refers_to for row in pages if row.page_id in (None, 0, 1, 2)} == {3}
    assert {row.url for row in pages} >= {
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20forged",
        URLS[5],
    }

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert archive_bytes.count(HTML[6].encode()) == 1
    headers = list(RecordReader(io.BufferedReader(io.BytesIO(archive_bytes))))
    assert {
        uuid.UUID(header["warc-record-id"][1:-1]).version for header in headers
    } == {3}


def test_task_retry_after_write_does_not_duplicate_records(spark, tmp_path):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost")

    class FailingWriter(WarcWriter):
        def write(self, iterator):
            return super().write(yield_then_fail_first_attempt(iterator))

    class FailingSource(WarcDataSource):
        @classmethod
        def name(cls):
            return "failing_warc"

        def writer(self, schema, overwrite):
            return FailingWriter(self.options["path"], file_bytes=500)

    spark.dataSource.register(FailingSource)
    ids = [f"<urn:test:{i:02}>" for i in range(30)]
    rows = [("resource", record_id, "2025-01-01T00:00:00Z") for record_id in ids]
    records = create_df(
        spark, rows, "record_type string, record_id string, date string"
    )
    records.write.format("failing_warc").mode("append").save(str(tmp_path))
    assert list(tmp_path.glob("_pending/*.warc.gz"))
    assert sorted(row.record_id for row in read_warc(spark, tmp_path).collect()) == ids


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGES_SCHEMA), tmp_path / "archives")
    assert read_pages(spark, tmp_path / "archives").collect() == []


def test_digests_match_reference_sql(spark, tmp_path):
    rows = [
        dict(zip(("page_id", "url", "html"), row))
        for row in zip(range(len(HTML)), URLS, HTML)
    ]
    write_part(tmp_path, "pages", rows, PAGES_SCHEMA)
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        sql_rows(tmp_path, queries_sql.ARCHIVED_PAGES),
    )
