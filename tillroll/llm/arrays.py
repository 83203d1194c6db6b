"""Vectorized operations on variable-length values, stored as flat arrays with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def offsets(lengths) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the end offset of the last value."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values, or equal rows of a matrix."""
    changes = values[1:] != values[:-1]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = changes if values.ndim == 1 else changes.any(axis=1)
    return np.flatnonzero(is_boundary)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    bounds = run_offsets(keys[order])
    for start, end in zip(bounds, bounds[1:]):
        yield int(keys[order[start]]), order[start:end]


def slice_by_weight(weights, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight up to ``limit``, or a single oversized item."""
    bounds, start = offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each integer, using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``bounds`` (in elements, not bytes)."""
    buffers = [None, pa.py_buffer(bounds * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no key spans two batches. The input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield batch[:last_key_start]
        pending = [batch[last_key_start:]]
    yield from pending
