"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that cover all items, each within ``budget``. An item above it is a slice of its own."""
    bounds = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_text_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts with at most ``max_bytes`` in their ``text`` column. No text is cut."""
    yield from (
        batch[piece] for piece in batch_slices(byte_lengths(batch["text"]), max_bytes)
    )
    # Workers outlive their tasks, and Arrow would keep the most that any of those has needed.
    pa.default_memory_pool().release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For consecutive items of these lengths, the item that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start`` to ``start + length``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts in one array, and the texts' offsets in it."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of non-null texts in one array, and the texts' offsets in it."""
    joined = str(flatten_bytes(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def find_runs(kinds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of one non-zero kind. A run also ends at each of ``breaks``."""
    changes = np.ones(len(kinds) + 1, bool)
    changes[1:-1] = kinds[1:] != kinds[:-1]
    changes[breaks] = True
    edges = np.flatnonzero(changes)
    wanted = kinds[edges[:-1]] != 0
    return edges[:-1][wanted], edges[1:][wanted]


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The distinct slices of ``data`` between ``offsets``, as bytes, and each slice's number among them."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


class UnionFind:
    """Union-find over the numbers below ``size``. It keeps what any number of links connect in linear space."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (apart := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[apart]]
            right = self.roots[right[apart]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(shortcut := self.roots[self.roots], self.roots):
                self.roots = shortcut
