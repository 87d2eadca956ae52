"""Sparse-to-dense conversion for batches of stays, and packing of hourly rows.

These functions run inside tasks, on the Arrow batches of `grid`. Spark interprets functions over
nested arrays one element at a time, whereas this module vectorises each column across many stays.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from staygrid.functions.numbers import EPSILON

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of bins to densify at a time, which bounds a task's memory usage.
BINS_PER_BATCH = 8192

# Number of columns per 64-bit mask, at one bit each. The sign bit is left unset.
COLUMNS_PER_MASK = 63

_FORWARD_FILL_MODES = ("held", "imputed")


class SeriesSpec(NamedTuple):
    """Specification for deriving one dense column from a variable's sparse cells.

    Observed bins take the cell's `value`. Missing bins are filled according to `gaps`: 'null' and
    'zero' use a constant, while 'held' and 'imputed' forward-fill. Before the first observation,
    'held' uses zero and 'imputed' uses the stay's mean.
    """

    variable: str
    value: Literal["mean", "n", "one"]
    gaps: Literal["null", "zero", "held", "imputed"]


def get_source_variables(columns: Sequence[SeriesSpec]) -> list[str]:
    """Return the columns' distinct source variables. A cell's `slot` is an index into this list."""
    return list(dict.fromkeys(column.variable for column in columns))


class Stays:
    """A batch of stays, each with a max_bin, whose bins are concatenated into one flat array."""

    def __init__(self, batch: pa.RecordBatch):
        self.rows = batch
        self.lengths = _get_bin_counts(batch)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owners = np.repeat(np.arange(len(batch)), self.lengths)
        self.bins = (np.arange(len(self.owners)) - self.starts[self.owners]).astype(
            np.int32
        )

    @classmethod
    def split(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Stays"]:
        for batch in filter(len, batches):
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(_get_bin_counts(batch)) // BINS_PER_BATCH)
                )
                + 1
            )
            for start, stop in zip([0, *split_points], [*split_points, len(batch)]):
                yield cls(batch.slice(start, stop - start))

    def spread(self, columns: Sequence[SeriesSpec]) -> Iterator[pa.Array]:
        """Yield one dense array per column from the stays' sorted (slot, bin, mean, n) `cells`."""
        for column, (observed, stay_idx, bin_idx) in zip(
            columns, self._measured(columns)
        ):
            yield self._series(column.gaps, observed, stay_idx, bin_idx)

    def filled_cells(self, columns: Sequence[SeriesSpec]) -> Iterator[pa.Array]:
        """Yield a sparse encoding of `spread` that omits defaults (null for 'null' gaps, else 0).

        Each chunk of COLUMNS_PER_MASK columns yields two arrays with one element per bin: a bitmask
        of the columns that may have a non-default value, and a list of those values.
        """
        for chunk in batched(zip(columns, self._measured(columns)), COLUMNS_PER_MASK):
            masks, counts = np.zeros((2, len(self.bins)), np.int64)
            positions, values = [], []
            for bit, (column, cells) in enumerate(chunk):
                row_idx, filled = self._filled(column.gaps, *cells)
                positions.append((row_idx, counts[row_idx]))
                values.append(filled)
                masks[row_idx] |= 1 << bit
                counts[row_idx] += 1
            offsets = np.r_[0, np.cumsum(counts)]
            order = np.empty(offsets[-1], np.int64)
            order[
                np.concatenate([offsets[row_idx] + pos for row_idx, pos in positions])
            ] = np.arange(offsets[-1])
            yield pa.array(masks)
            yield pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.concat_arrays(values).take(order)
            )

    def _measured(
        self, columns: Sequence[SeriesSpec]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each column's observed values with their stay and bin indices."""
        cells = self.rows["cells"].flatten()
        slot_by_variable = {
            variable: slot
            for slot, variable in enumerate(get_source_variables(columns))
        }
        cell_counts = self.rows["cells"].value_lengths().fill_null(0).to_numpy()
        stay_idx = np.repeat(np.arange(len(cell_counts)), cell_counts)
        slot_idx = cells.field("slot").to_numpy()
        bin_idx = cells.field("bin").to_numpy()
        values = {name: cells.field(name).cast(pa.float64()) for name in ("mean", "n")}
        values["one"] = pa.array(np.ones(len(cells)))
        for column in columns:
            cell_idx = np.flatnonzero(slot_idx == slot_by_variable[column.variable])
            yield values[column.value].take(cell_idx), stay_idx[cell_idx], bin_idx[
                cell_idx
            ]

    def _series(
        self,
        fill_mode: str,
        observed: pa.Array,
        stay_idx: np.ndarray,
        bin_idx: np.ndarray,
    ) -> pa.Array:
        n_stays = len(self.rows)
        # Each bin indexes into an array of one fill value per stay followed by the observed values.
        take_idx = self.owners.copy()
        in_range = (bin_idx >= 0) & (bin_idx < self.lengths[stay_idx])
        take_idx[(self.starts[stay_idx] + bin_idx)[in_range]] = (
            n_stays + np.flatnonzero(in_range)
        )
        if fill_mode in _FORWARD_FILL_MODES:
            run_starts = np.flatnonzero((take_idx >= n_stays) | (self.bins == 0))
            take_idx = np.repeat(
                take_idx[run_starts], np.diff(run_starts, append=len(take_idx))
            )
        return pa.concat_arrays(
            [_compute_fill_values(fill_mode, observed, stay_idx, n_stays), observed]
        ).take(take_idx)

    def _filled(
        self,
        fill_mode: str,
        observed: pa.Array,
        stay_idx: np.ndarray,
        bin_idx: np.ndarray,
    ) -> tuple[np.ndarray, pa.Array]:
        """The distinct rows in which `_series` may not be blank, and its values there."""
        if fill_mode in _FORWARD_FILL_MODES:
            has_cells = np.bincount(stay_idx, minlength=len(self.rows)) > 0
            row_idx = np.flatnonzero(has_cells[self.owners])
            return row_idx, self._series(fill_mode, observed, stay_idx, bin_idx).take(
                row_idx
            )
        valid_idx = np.flatnonzero((bin_idx >= 0) & (bin_idx < self.lengths[stay_idx]))
        row_idx = (self.starts[stay_idx] + bin_idx)[valid_idx]
        # Deduplicate cells in the same bin, keeping the last.
        is_last = row_idx != np.r_[row_idx[1:], -1]
        return row_idx[is_last], observed.take(valid_idx[is_last])

    def matrices(self, columns: Sequence[SeriesSpec]) -> pa.Array:
        """Return the output of `spread` as one matrix per stay."""
        series = pa.concat_arrays(list(self.spread(columns)))
        series_starts = self.starts[:, None] + len(self.bins) * np.arange(len(columns))
        lengths = np.repeat(self.lengths, len(columns))
        shifts = np.repeat(
            series_starts.ravel() - (np.cumsum(lengths) - lengths), lengths
        )
        return self._nested(series.take(np.arange(len(series)) + shifts), len(columns))

    def unpack(self, width: int) -> pa.Array:
        """Decode each stay's `pieces`, packed by `pack_rows` from `width` columns, into a matrix."""
        matrices = []
        for pieces, length in zip(self.rows["pieces"].to_pylist(), self.lengths):
            matrix = np.zeros((width, length), np.float32)
            if pieces:
                bins, cells = map(
                    np.hstack, zip(*(_unpack_cells(piece, width) for piece in pieces))
                )
                has_duplicates = len(np.unique(bins)) < len(bins)
                order = (
                    np.lexsort(cells[::-1]) if has_duplicates else np.arange(len(bins))
                )
                unique_bins, first_idx = np.unique(bins[order], return_index=True)
                in_range = (unique_bins >= 0) & (unique_bins < length)
                matrix[:, unique_bins[in_range]] = cells[:, order[first_idx[in_range]]]
            matrices.append(matrix.ravel())
        return self._nested(pa.array(np.concatenate(matrices)), width)

    def _nested(self, values: pa.Array, width: int) -> pa.Array:
        offsets = np.cumsum(np.r_[0, np.repeat(self.lengths, width)])
        series = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        return pa.ListArray.from_arrays(
            np.arange(0, len(offsets), width, np.int32), series
        )


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress (stay_id, bin, values...) rows to one (stay_id, bins, cells) row per stay and batch.

    Cells are stored column by column so that repeated values are adjacent.
    """
    for batch in filter(len, batches):
        batch = batch.sort_by("stay_id")
        stay_ids, bins, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        split_points = np.flatnonzero(stay_ids[1:] != stay_ids[:-1]) + 1
        cells = np.split(np.stack(columns), split_points, axis=1)
        yield pa.record_batch(
            {
                "stay_id": batch["stay_id"].take(np.r_[0, split_points]),
                "bins": [
                    stay_bins.tobytes() for stay_bins in np.split(bins, split_points)
                ],
                "cells": [
                    pa.compress(stay_cells.tobytes(), "zstd", asbytes=True)
                    for stay_cells in cells
                ],
            }
        )


def _unpack_cells(piece: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    cells = pa.decompress(piece["cells"], width * len(piece["bins"]), "zstd")
    bins = np.frombuffer(piece["bins"], np.int32)
    return bins, np.frombuffer(cells, np.float32).reshape(width, -1)


def _get_bin_counts(stays: pa.RecordBatch) -> np.ndarray:
    return np.maximum(stays["max_bin"].fill_null(-1).to_numpy().astype(np.int64) + 1, 0)


def _compute_fill_values(
    fill_mode: str, observed: pa.Array, stay_idx: np.ndarray, n_stays: int
) -> pa.Array:
    """Compute each stay's fill value for bins with no observed or forward-filled value."""
    if fill_mode == "null":
        return pa.nulls(n_stays, pa.float64())
    if fill_mode != "imputed":
        return pa.array(np.zeros(n_stays))
    totals = np.bincount(stay_idx, observed.to_numpy(zero_copy_only=False), n_stays)
    means = totals / np.maximum(np.bincount(stay_idx, minlength=n_stays), 1)
    means[stay_idx[observed.is_null().to_numpy(zero_copy_only=False)]] = 0
    return pa.array(np.where(abs(means) < EPSILON, 0, means))
