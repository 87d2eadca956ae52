"""Read and write ZIP-packaged web archives (WACZ), using range reads instead of extraction.

A package stores its WARC files without ZIP compression, with each record gzipped individually,
alongside an index of record offsets. Reading takes two steps: `read_index` parses ZIP directories
and indexes into a DataFrame of byte ranges, and `read_records` fetches any subset of those ranges.
This lets many tasks read one large package, and a single page needs only one small read.

Tasks open packages through Arrow's file systems: shared local paths, HDFS, S3, GCS or Azure.
"""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from staygrid.llm.columns import fingerprint
from staygrid.llm.warc_records import (
    format_index_line,
    format_record,
    parse_index_line,
    parse_record,
)
from staygrid.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    inflate,
    read_directory,
)
from staygrid.operators.skew import salted_join
from staygrid.storage.location import Location
from staygrid.storage.scratch import save_step

PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 100_000

# Records that start in the same byte range of this size are read by the same task.
RANGE_BYTES = 4 << 20
# Reading through a gap of up to this size is cheaper than a second request.
GAP_BYTES = 64 << 10

_ARCHIVE_FILENAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4

_PACKAGE_SCHEMA = pa.schema({"package": pa.string(), "n_records": pa.int64()})
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "position": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row and return (package, n_records).

    The payload is the untruncated html in UTF-8, or empty if html is null. Identical payloads of
    at least `min_revisit_bytes` are deduplicated: rows with the smallest page_id become response
    records, and the rest become revisit records that refer to that page. A row with a null page_id
    is always a response. Duplicate rows each get a record, extra columns are ignored, and empty
    input produces no packages. Characters that are invalid in a URL are percent-encoded.

    Each task attempt writes to a unique filename, and only successful attempts appear in the
    result. If an executor may have been lost, use the result instead of listing the directory.
    """
    output_uri = Location(pages_df.sparkSession, output_dir).uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", fingerprint(col("payload")))
    revisits_df = _find_duplicate_payloads(
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_row_dicts(batches)
        for first_row in rows:
            package = f"{output_uri}/{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                package, chain([first_row], rows), date, package_bytes
            )
            yield pa.record_batch([[package], [n_records]], schema=_PACKAGE_SCHEMA)

    records_df = payloads_df.join(revisits_df, ["page_id", "content"], "left").drop(
        "content"
    )
    return save_step(
        records_df.mapInArrow(write_partition, from_arrow_schema(_PACKAGE_SCHEMA))
    )


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list .wacz file paths in a `package` column, without opening the files."""
    options = {"pathGlobFilter": "*.wacz", "recursiveFileLookup": True}
    return spark.read.load(input_dir, "binaryFile", **options).select(
        col("path").alias("package")
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return (package, url, timestamp, mime, position, length) for each indexed record.

    Paths come from the `package` column; nulls and duplicates are dropped. Reading fails if a
    package has no index or an indexed WARC file is ZIP-compressed.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_row_dicts(batches):
            for entries in batched(_read_index_entries(row["package"]), 10_000):
                yield pa.RecordBatch.from_pylist(list(entries), _INDEX_ENTRY_SCHEMA)

    paths_df = _repartition_by_keys(
        packages_df.select("package").dropna(), "package"
    ).distinct()
    return paths_df.mapInArrow(read_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch one record for each given row of `read_index` output.

    The columns are record_id, record_type, page_id, url, date, payload, payload_bytes,
    payload_digest (base32 SHA-1), refers_to_record and refers_to (a page_id). A revisit record has
    a null payload, with the declared size and digest of the original payload. Reading fails if a
    record is truncated or its digest does not match.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package, entries in groupby(
            _iter_row_dicts(batches), itemgetter("package")
        ):
            with _opened(package) as file:
                for byte_ranges in _coalesce_byte_ranges(entries):
                    yield pa.RecordBatch.from_pylist(
                        list(_fetch_records(file, byte_ranges)), _RECORD_SCHEMA
                    )

    ranges_df = index_df.select("package", "position", "length")
    return (
        _repartition_by_keys(ranges_df, "package", floor(col("position") / RANGE_BYTES))
        .sortWithinPartitions("package", "position")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count to prevent AQE coalescing: rows are small but costly."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _find_duplicate_payloads(df: DataFrame) -> DataFrame:
    """Return (page_id, content, original) for pages that duplicate a lower page_id's payload."""
    pages_df = save_step(
        df.select("content", "page_id", "url").where("page_id IS NOT NULL")
    )
    originals_df = (
        pages_df.groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last"),
        )
        .where("last > original.page_id")
    )
    duplicates_df = salted_join(pages_df, originals_df, "content", "page_id").where(
        "page_id > original.page_id"
    )
    return save_step(duplicates_df.select("page_id", "content", "original").distinct())


def _write_package(
    package: str, pages: Iterator[dict], date: str, package_bytes: int
) -> int:
    """Write pages until the package reaches its size or record limit; return the record count."""
    file_system, path = _resolve_filesystem(package)
    file_system.create_dir(path.rpartition("/")[0])
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with file_system.open_output_stream(path) as sink, zipfile.ZipFile(
        sink, "w"
    ) as zip_file:
        with zip_file.open(
            f"archive/{_ARCHIVE_FILENAME}", "w", force_zip64=True
        ) as archive:
            for page in pages:
                fields, record = format_record(page, date)
                compressed = zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)
                archive.write(compressed)
                checksum.update(compressed)
                index_lines.append(
                    format_index_line(fields, _ARCHIVE_FILENAME, size, len(compressed))
                )
                size += len(compressed)
                if size >= package_bytes or len(index_lines) == PACKAGE_RECORDS:
                    break
        index_data = "".join(sorted(index_lines)).encode()
        zip_file.writestr("indexes/index.cdxj", index_data, zipfile.ZIP_DEFLATED)
        resources = [
            _build_resource_entry(
                f"archive/{_ARCHIVE_FILENAME}", size, checksum.hexdigest()
            ),
            _build_resource_entry(
                "indexes/index.cdxj",
                len(index_data),
                hashlib.sha256(index_data).hexdigest(),
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _build_resource_entry(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.partition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _read_index_entries(package: str) -> Iterator[dict]:
    """Yield all index entries in a package, converting WARC offsets to absolute byte positions."""
    with _opened(package) as file:
        members = read_directory(file)
        warc_offsets = {
            member.name.removeprefix("archive/"): member.data_offset(file)
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        }
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise CorruptArchiveError("There is no index")
        for index in indexes:
            chunks = index.chunks(file)
            for line in _iter_lines(
                inflate(chunks, _GZIP_WBITS) if index.name.endswith(".gz") else chunks
            ):
                if line.strip() and not line.startswith(b"!meta "):
                    entry = parse_index_line(line)
                    if entry["filename"] not in warc_offsets:
                        raise CorruptArchiveError(
                            f"{entry['filename']} is not a stored member"
                        )
                    position = warc_offsets[entry["filename"]] + int(entry["offset"])
                    length = int(entry["length"])
                    yield entry | {
                        "package": package,
                        "position": position,
                        "length": length,
                    }


def _coalesce_byte_ranges(entries: Iterable[dict]) -> Iterator[list[tuple[int, int]]]:
    """Batch nearby (start, stop) ranges into single reads. Entries must be sorted by position."""
    byte_ranges = []
    for entry in entries:
        start = entry["position"]
        if byte_ranges and (
            start - byte_ranges[-1][1] > GAP_BYTES
            or start - byte_ranges[0][0] >= RANGE_BYTES
        ):
            yield byte_ranges
            byte_ranges = []
        byte_ranges.append((start, start + entry["length"]))
    yield byte_ranges


def _fetch_records(
    file: pa.NativeFile, byte_ranges: list[tuple[int, int]]
) -> Iterator[dict]:
    read_start = byte_ranges[0][0]
    read_stop = byte_ranges[-1][1]
    data = file.read_at(read_stop - read_start, read_start)
    for start, stop in byte_ranges:
        record = data[start - read_start : stop - read_start]
        is_gzipped = record.startswith(_GZIP_MAGIC)
        yield parse_record(
            zlib.decompress(record, _GZIP_WBITS) if is_gzipped else record
        )


@contextmanager
def _opened(package: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, adding its path to any parsing or decompression error."""
    file_system, path = _resolve_filesystem(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(f"{package}: {error}") from error


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (unescaped, s3a scheme for S3) to an Arrow file system and path."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _iter_row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
