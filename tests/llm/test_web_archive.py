import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from staygrid.llm.warc_records import format_record, parse_record
from staygrid.llm.web_archive import (
    list_packages,
    read_index,
    read_records,
    write_packages,
)
from staygrid.llm.zip_directory import CorruptArchiveError, read_directory
from tests.llm.support import PAGES_SCHEMA
from tests.support import frame, collect_sorted

# Synthetic pages, some of which contain WARC headers or ZIP signatures.
CRAWLED_PAGES = [
    (7, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/é b\r\nWARC-Type: x", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://c.example/", "WARC/1.1\r\n\r\nPK\x05\x06\0é" * 50_000),
    (7, "http://a.example/", "<p>same</p>"),
    (None, "http://d.example/", "<p>same</p>"),
]


def test_pages_round_trip_and_duplicates_refer_to_smallest_id(spark, tmp_path):
    pages_df = (
        frame(spark, PAGES_SCHEMA, CRAWLED_PAGES)
        .withColumn("payload", lit(1))
        .repartition(2)
    )
    packages_df = write_packages(
        pages_df, str(tmp_path / "a folder"), package_bytes=500
    )
    records_df = read_records(read_index(packages_df))
    large_payload = CRAWLED_PAGES[4][2].encode()
    assert packages_df.count() > 2
    assert collect_sorted(
        records_df, "page_id", "url", "payload", "payload_bytes", "refers_to"
    ) == [
        (None, "http://d.example/", b"<p>same</p>", 11, None),
        (
            3,
            "http://b.example/%C3%A9%20b%0D%0AWARC-Type:%20x",
            b"<p>same</p>",
            11,
            None,
        ),
        (4, None, b"", 0, None),
        (5, "", None, 0, 4),
        (6, "http://c.example/", large_payload, len(large_payload), None),
        *[(7, "http://a.example/", None, 11, 3)] * 2,
    ]
    records_by_page_id = {
        row.page_id: row for row in records_df.drop("payload").collect()
    }
    assert records_by_page_id[7].refers_to_record == records_by_page_id[3].record_id
    assert records_by_page_id[5].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"

    for file in (tmp_path / "a folder").iterdir():
        with zipfile.ZipFile(file) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_deduplicates_skewed_payloads_and_respects_min_revisit_bytes(
    spark, tmp_path, hot_keys
):
    rows = [
        (n, f"http://a.example/{n}", "long enough" if n % 3 else "tiny")
        for n in range(90)
    ]
    packages_df = write_packages(
        frame(spark, PAGES_SCHEMA, rows), str(tmp_path), min_revisit_bytes=5
    )
    expected = [(n, 1 if n % 3 and n > 1 else None) for n in range(90)]
    assert (
        collect_sorted(read_records(read_index(packages_df)), "page_id", "refers_to")
        == expected
    )


def test_empty_input_writes_no_packages(spark, tmp_path):
    packages_df = write_packages(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_records(read_index(packages_df)).isEmpty()
    assert not list(tmp_path.iterdir())


def test_reads_only_requested_byte_ranges_from_third_party_package(spark, tmp_path):
    valid_record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n u:good\r\n"
    valid_record += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    # Deliberately corrupt record that causes an error only if its byte range is read.
    corrupt_record = b"not a record"
    entries = [
        ("u:bad", 0, len(corrupt_record)),
        ("u:good", len(corrupt_record), len(valid_record)),
    ]
    index_lines = ['!meta 0 {"format": "cdxj"}\n'] + [
        f"key 2020 {json.dumps(dict(url=url, offset=str(offset), length=str(length), filename='x.warc'))}\n"
        for url, offset, length in entries
    ]
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as package:
        package.writestr(
            "indexes/a.cdx.gz",
            b"".join(gzip.compress(line.encode()) for line in index_lines),
        )
        package.writestr("archive/x.warc", corrupt_record + valid_record)

    index_df = read_index(list_packages(spark, str(tmp_path)))
    records_df = read_records(index_df.filter("url = 'u:good'"))
    assert collect_sorted(records_df, "url", "record_type", "payload") == [
        ("u:good", "resource", b"hi")
    ]
    with pytest.raises(PythonException, match="foreign.wacz: Not a whole WARC record"):
        read_records(index_df).collect()


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10])
def test_read_directory_is_compatible_with_stdlib_zipfile(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "a": b"x" * 3_000_000,
        "é/b": b"",
        "c": bytes(range(256)) * 9,
        "d": b"end",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 in a comment is not the end record"
        for name, content in contents.items():
            package.writestr(name, content, zipfile.ZIP_DEFLATED * (name == "c"))
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 10)

    file = pa.BufferReader(buffer.getvalue())
    members = read_directory(file)
    assert {
        member.name: b"".join(member.chunks(file)) for member in members
    } == contents
    with pytest.raises(CorruptArchiveError):
        read_directory(pa.BufferReader(buffer.getvalue()[:-50]))


class LargeOffsetFile(io.BytesIO):
    """In-memory file whose contents start at a 5 GiB offset. Earlier bytes are never accessed."""

    SKIPPED = 5 << 30

    def tell(self):
        return self.SKIPPED + super().tell()

    def seek(self, position):
        return super().seek(position - self.SKIPPED)

    def size(self):
        return self.SKIPPED + len(self.getvalue())

    def read_at(self, count, position):
        return self.getvalue()[position - self.SKIPPED :][:count]


def test_reads_zip64_member_at_offset_beyond_4_gib():
    file = LargeOffsetFile()
    content = b"away" * 20_000
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("far", content)
    (member,) = read_directory(file)
    assert (member.header_offset, b"".join(member.chunks(file))) == (
        LargeOffsetFile.SKIPPED,
        content,
    )


def test_modified_payload_fails_digest_check():
    page = {"page_id": 1, "url": "u:a", "payload": b"hello", "original": None}
    _, record = format_record(page, "2020-01-01T00:00:00Z")
    with pytest.raises(CorruptArchiveError, match="digest"):
        parse_record(record.replace(b"hello", b"jello"))
