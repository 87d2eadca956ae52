"""Streaming SHA-256 digests of row groups that may be too large to collect in memory."""

import hashlib
from collections.abc import Iterator
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def digest_consecutive_rows(
    df: DataFrame, key_col: str, text_col: str, separator: str
) -> DataFrame:
    """Replace `text_col` with `sha256`, the digest of a key's joined texts, set on its last row.

    Rows with the same key must be contiguous within one partition, and keys must not be null. Null
    texts are skipped. Hashing is incremental, so a task holds two batches regardless of group size.
    """
    separator_bytes = separator.encode()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, prefix = hashlib.sha256(), b""
        for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
            keys = [
                *batch[key_col].to_pylist(),
                next_batch and next_batch[key_col][0].as_py(),
            ]
            digests = [None] * len(batch)
            for i, text_bytes in enumerate(batch[text_col].to_pylist()):
                if text_bytes is not None:
                    hasher.update(prefix + text_bytes)
                    prefix = separator_bytes
                if keys[i] != keys[i + 1]:
                    digests[i], hasher, prefix = (
                        hasher.hexdigest(),
                        hashlib.sha256(),
                        b"",
                    )
            yield batch.drop_columns(text_col).append_column(
                "sha256", pa.array(digests, pa.string())
            )

    schema = df.drop(text_col).withColumn("sha256", lit(None).cast("string")).schema
    return df.withColumn(text_col, col(text_col).cast("binary")).mapInArrow(
        hash_partition, schema
    )
