"""Paths on any file system that Spark supports: local, HDFS or an object store."""

import json
import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"


def files_fingerprint(spark: SparkSession, paths: list[str]) -> list:
    """Fingerprint all files at or under `paths` by path, size and modification time."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    summary_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return list(summary_df.first())


@dataclass(frozen=True)
class Location:
    """A file or folder. Handles listings and small metadata files; Spark handles the data I/O."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _status(self):
        return self._file_system.getFileStatus(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self.exists() and self._status().isDirectory()

    def file_size(self) -> int:
        return self._status().getLen()

    def last(self, pattern: str) -> "Location | None":
        """Return the last glob match in this folder in name order, or None if nothing matches."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def fingerprint(self) -> list | None:
        """Return a fingerprint based on file metadata, or None if the path does not exist."""
        if not self.exists():
            return None
        if not self.is_folder():
            return [self.file_size(), self._status().getModificationTime()]
        return files_fingerprint(self.spark, [self.path])

    def parquet_columns(self) -> list[str]:
        """Read the top-level column names from the Parquet footer without running a Spark job."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(
            self.spark._jsc.hadoopConfiguration(), self._hadoop_path
        )
        schema = footer.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]

    def read_json(self) -> dict:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, record: dict) -> None:
        self.write_text(json.dumps(record, indent=1))

    def write_text(self, text: str) -> None:
        """Create a new, hand-editable file by writing to a temporary path and then renaming it."""
        file_system = self._file_system
        if is_instance_of(
            self.spark.sparkContext._gateway, file_system, _CHECKSUM_FS_CLASS
        ):
            # Skip the local checksum file, which would make Hadoop reject the file after an edit.
            file_system = file_system.getRawFileSystem()
        temp_path = Location(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.draft"
        )._hadoop_path
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"Another job has already written {self.path}")
