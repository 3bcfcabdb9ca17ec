"""NumPy helpers for ragged arrays: many short lists stored in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit constant nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def is_in_duplicate_run(is_first: np.ndarray) -> np.ndarray:
    """Given the output of ``is_run_start``, return a mask of values equal to an adjacent value."""
    return ~(is_first & np.roll(is_first, -1))


def dense_ids(*columns: np.ndarray) -> np.ndarray:
    """Assign a dense integer ID to each distinct combination of the non-negative columns."""

    def factorize(keys: np.ndarray) -> np.ndarray:
        return pc.dictionary_encode(pa.array(keys)).indices.to_numpy().astype(np.int64)

    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = factorize(keys)
        keys = keys * radix + column
    return factorize(keys)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fixed, bijective 64-bit mixer in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift in (32, 29):
        mixed *= GOLDEN_RATIO_64
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive values."""
    count = max(len(values) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes = hashes * GOLDEN_RATIO_64 + values[offset : offset + count].astype(
            np.uint64
        )
    return mix64(hashes)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and offsets; the inverse of ``to_binary_array``."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a byte matrix to a byte string."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(strings: pa.Array, width: int) -> np.ndarray:
    """Convert fixed-width byte strings to a matrix with one row per string."""
    fixed = strings.cast(pa.binary(width))
    data = np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    )
    return data.reshape(len(fixed), width)


def as_sortable_rows(matrix: np.ndarray) -> np.ndarray:
    """View each row of bytes as a single value that sorts in Spark's binary order."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def build_struct_lists(
    parent_indices: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group records into ``count`` lists of structs by ``parent_indices``, which must be ascending."""
    records = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=count))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), records)
