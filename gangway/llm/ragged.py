"""Vectorized helpers for ragged arrays in Arrow's layout of flat values and offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_of(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets (the inverse of ``to_bytes``)."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decode code points into strings split at ``offsets``, skipping zeros."""
    text = codes[codes > 0].astype("<u4").tobytes().decode("utf-32-le")
    return split_at_offsets(text, lengths_to_offsets(codes > 0)[offsets])


def split_at_offsets(text: str, offsets: np.ndarray) -> pa.Array:
    """Split ``text`` into a string array at the given character ``offsets``."""
    data = np.frombuffer(text.encode(), np.uint8)
    continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
    extra_bytes = np.searchsorted(
        continuation_indices - np.arange(len(continuation_indices)), offsets, "right"
    )
    return from_bytes(data, offsets + extra_bytes, pa.string())


def is_alpha(codes: np.ndarray) -> np.ndarray:
    """Apply ``str.isalpha`` to each code point."""
    return np.strings.isalpha(codes.view("<U1"))


def is_in(data: np.ndarray, value_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``value_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(b in value_set for b in range(256))), bool
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight <= ``limit``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
