"""Arrow and NumPy helpers for code that runs inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take 10 to 30 times the text that they describe.
TEXT_BYTES = 4 << 20
ROW_BYTES = 256


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    limit: int = TEXT_BYTES,
    row_bytes: int = ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Regroup whole rows, in order, into batches with about ``limit`` bytes of ``text`` and ``row_bytes`` a row."""
    held, room = [], limit
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + row_bytes
        )
        first = taken = 0
        while first < len(batch):
            last = min(int(np.searchsorted(ends, taken + room)), len(batch) - 1)
            held.append(batch[first : last + 1])
            room -= ends[last] - taken
            first, taken = last + 1, ends[last]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], limit
        release_memory()
    if held:
        yield pa.concat_batches(held)


def release_memory() -> None:
    """Hand freed memory back to the system.

    Arrow and NumPy each keep what they have freed, and a worker lives through many stages, so it would otherwise grow
    to the sum of both libraries' peaks and stay there.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows that are sorted by an integer key so that no key spans two batches.

    This lets many small groups share the fixed cost of a batch. The caller bounds the size of a group.
    """
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def run_slices(keys: np.ndarray) -> Iterator[slice]:
    """The slice of each run of equal keys."""
    return (slice(*ends) for ends in pairwise([*run_starts(keys).tolist(), len(keys)]))


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes, but for the last item's, add up to less than ``limit``."""
    return run_slices(sizes_to_offsets(sizes)[:-1] // limit)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order, found by sorting, which beats hashing when most of them differ."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive items begins, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive items, the number of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start with the given size, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive values as lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers one to one onto random-looking ones, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
