"""Packs documents into training sequences using bounded-space online best-fit bin packing.

Each partition is processed as one stream. Each incoming piece is added to the open sequence with
the tightest fit. If it fits none and the open-bin limit is reached, the fullest bin is closed first
(Csirik and Johnson, 2001). A task therefore holds a bounded number of sequences regardless of input
size, no shuffle is needed, and the order of a data mixture is preserved up to local reordering.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, count, groupby
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    inline,
    input_file_block_start,
    input_file_name,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staygrid.functions.constants import create_lookup_table
from staygrid.llm.arrays import chunk_slices
from staygrid.llm.tokens import Encoder, WordEncoder

SEQUENCE_TOKENS = 4096
MAX_OPEN_BINS = 1024
ID_BYTES = 4

_CHUNK_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 256

_PIECE_TYPE = pa.struct(
    {
        "id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


class Piece(NamedTuple):
    id: int | None
    number: int
    start: int
    length: int
    token_ids: bytes
    arrival: int = 0


class _OpenBins:
    """Open bins indexed by free space. Bit f of the bitset is set if any bin has f tokens free."""

    def __init__(self):
        self._bitset = 0
        self._by_free = defaultdict(list)
        self.count = 0

    def put(self, free_space: int, pieces: list[Piece]) -> None:
        self._by_free[free_space].append(pieces)
        self._bitset |= 1 << free_space
        self.count += 1

    def take_fullest(self, min_free_space: int = 0) -> tuple[int, list[Piece]] | None:
        """Pop the fullest bin with at least `min_free_space`, as (free space, pieces) or None."""
        candidate_bits = self._bitset >> min_free_space
        if not candidate_bits:
            return None
        free_space = (
            min_free_space + (candidate_bits & -candidate_bits).bit_length() - 1
        )
        pieces = self._by_free[free_space].pop(0)
        if not self._by_free[free_space]:
            self._bitset ^= 1 << free_space
        self.count -= 1
        return free_space, pieces


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Pack pieces by best fit and yield bins as they close. Ties go to the oldest bin."""
    bins = _OpenBins()
    for piece in pieces:
        best_bin = bins.take_fullest(piece.length)
        if best_bin is None and piece.length < capacity and bins.count == open_bins:
            yield bins.take_fullest()[1]
        free_space, bin_pieces = best_bin or (capacity, [])
        bin_pieces.append(piece)
        if free_space == piece.length:
            yield bin_pieces
        else:
            bins.put(free_space - piece.length, bin_pieces)
    while bins.count:
        yield bins.take_fullest()[1]


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    in_file_order: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Each document is encoded as its token IDs followed by `end_id`. Only documents longer than
    `capacity` are split, into full-length pieces and a remainder. `by_word` selects the faster
    `WordEncoder`.

    Returns one (sequence_id, token_ids, pieces) row per sequence. `token_ids` holds the sequence as
    little-endian unsigned 32-bit integers. Each element of `pieces` has the document `id`, the
    `piece` index, its `start` in the document, its `length`, and its `offset` in the sequence.

    Null or empty text is encoded as `end_id` alone. All rows are packed, including those with null
    or duplicate IDs, and other columns are ignored. Empty input produces no sequences. The result
    depends on partitioning and row order, so materialize shuffled input first for reproducibility.

    Sequence IDs are not consecutive, but increase with the arrival order of each sequence's first
    piece. Spark orders input files by size, so pass `in_file_order` when reading a sorted table to
    make the IDs follow the order in which its rows were written.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("Packing needs room for a token and at least one open bin")
    tokenizer_config = {"json": Path(tokenizer_file).read_text(encoding="utf-8")}
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_config)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = (WordEncoder if by_word else Encoder)(
                worker_cache["json"]
            )
        for stream_id, stream_batches in groupby(
            _split_batches_by_stream(batches), lambda batch: batch["stream"][0].as_py()
        ):
            bins = pack_best_fit(
                _tokenize_into_pieces(
                    stream_batches, worker_cache["encoder"], end_id, capacity
                ),
                capacity,
                open_bins,
            )
            for bin_batch in batched(bins, _SEQUENCES_PER_BATCH):
                sequences = [
                    _build_sequence_row(stream_id, pieces) for pieces in bin_batch
                ]
                yield pa.RecordBatch.from_pylist(sequences, _SEQUENCE_SCHEMA)

    input_df = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    input_df = input_df.withColumn("stream", spark_partition_id())
    streams_df = _assign_streams_by_file_split(input_df) if in_file_order else input_df
    return streams_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Explode packed sequences into one row per piece, with its IDs, position and `token_ids`."""
    piece_token_ids = expr(
        f"substring(token_ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        col("id").alias(id_col),
        "piece",
        "start",
        "length",
        piece_token_ids.alias("token_ids"),
        "sequence_id",
        "offset",
    )


def _assign_streams_by_file_split(df: DataFrame) -> DataFrame:
    """Assign a `stream` ID to each file split.

    Collecting the splits is safe because the driver already had to list them to plan the scan.
    """
    split_cols = {"file": input_file_name(), "start": input_file_block_start()}
    with_splits_df = df.withColumns(split_cols)
    join_keys = [*split_cols, "stream"]
    # Part numbers can exceed their zero padding, so sort by file name length first.
    splits = sorted(
        with_splits_df.select(join_keys).distinct().collect(),
        key=lambda row: (len(row.file), *row),
    )
    lookup_schema = {
        "file": "string",
        "start": "long",
        "stream": "int",
        "number": "int",
    }
    lookup_rows = ((*row, index) for index, row in enumerate(splits))
    lookup_df = broadcast(
        create_lookup_table(df.sparkSession, lookup_rows, **lookup_schema)
    )
    stream_expr = "nvl(number, raise_error('The documents were split anew; save them first')) AS stream"
    return with_splits_df.join(lookup_df, join_keys, "left").selectExpr(
        "id", "text", stream_expr
    )


def _split_batches_by_stream(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches at stream boundaries."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["stream"]).run_ends.to_pylist()
        yield from (batch[start:stop] for start, stop in zip([0, *run_ends], run_ends))


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, capacity: int
) -> Iterator[Piece]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    arrival_counter = count()
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in chunk_slices(text_sizes, _CHUNK_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            token_ids = token_ids.astype("<u4", copy=False)
            for doc_id, doc_start, doc_stop in zip(
                batch["id"][chunk].to_pylist(), offsets, offsets[1:]
            ):
                doc_bytes = token_ids[doc_start:doc_stop].tobytes() + end_bytes
                for piece_index, start in enumerate(
                    range(0, len(doc_bytes) // ID_BYTES, capacity)
                ):
                    piece_bytes = doc_bytes[
                        start * ID_BYTES : (start + capacity) * ID_BYTES
                    ]
                    yield Piece(
                        doc_id,
                        piece_index,
                        start,
                        len(piece_bytes) // ID_BYTES,
                        piece_bytes,
                        next(arrival_counter),
                    )
            # Without this, Arrow's pool retains about twice the memory that the task is using.
            pa.default_memory_pool().release_unused()


def _build_sequence_row(stream_id: int, pieces: list[Piece]) -> dict:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": stream_id << 32 | pieces[0].arrival,
        "token_ids": b"".join(piece.token_ids for piece in pieces),
        "pieces": [(*piece[:4], offset) for piece, offset in zip(pieces, offsets)],
    }
