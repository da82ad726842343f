"""Rebatch a task's Arrow record batches to bound the memory used by vectorized operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20
_ROW_BYTES = 64


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, fits ``target_size``."""
    return run_slices((np.cumsum(sizes) - sizes) // target_size)


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about 1 MB each, without splitting individual texts."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, _SLICE_BYTES
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about 1 MB in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive small batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the numeric key."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = run_starts(batch[key].to_numpy())[-1]
        if last_run_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_run_start]])
            buffer = []
        buffer.append(batch[last_run_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, starting with 0."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all columns."""
    return np.diff(run_starts(*columns), append=len(columns[0]))


def run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows that are equal in all columns."""
    for start, stop in pairwise([*run_starts(*columns).tolist(), len(columns[0])]):
        yield slice(start, stop)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based list offsets, including the final end offset."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
