"""Hashing and ragged arrays in numpy, for use inside tasks.

A ragged array is a flat array and its `bounds`: segment i runs from bounds[i] to bounds[i + 1].
"""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes) -> np.ndarray:
    """The bounds of consecutive segments of these sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = sizes
    return np.cumsum(bounds, out=bounds)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The segment of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which no column changes."""
    size = len(columns[0])
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [size]])[: size + 1]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each segment; 0 for an empty one."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of integers from 0, and the index of each among them.

    Where a key and its position fit into one integer, a plain sort does this three times as fast.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.unique(keys, return_inverse=True)
    tagged = (keys << bits) | np.arange(len(keys))
    tagged.sort()
    ordered = tagged >> bits
    index = np.empty(len(keys), np.int32)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    index[tagged & ((1 << bits) - 1)] = np.cumsum(is_first, dtype=np.int32) - 1
    return ordered.compress(is_first), index


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The position of each key in a sorted array, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per segment, holding its elements' raw bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The ragged array that `to_binary` stored."""
    parts = column.to_pylist()
    values = np.frombuffer(b"".join(parts), dtype)
    return values, sizes_to_offsets([len(part) for part in parts]) // values.itemsize


def encode_varints(
    values: np.ndarray, bounds: np.ndarray | None = None, rising: bool = False
) -> pa.Array:
    """One binary value per segment of integers from 0, at seven bits to the byte.

    Segments that are `rising` are stored as their steps, which are smaller.
    """
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    rest = values.astype(np.int64, copy=rising)
    if rising:
        firsts = bounds[:-1][np.diff(bounds) > 0]
        rest[1:] -= values[:-1]
        rest[firsts] = values[firsts]
    widths = np.ones(len(rest), np.uint8)
    for bits in range(7, int(rest.max(initial=0)).bit_length(), 7):
        widths += rest >= 1 << bits
    starts = sizes_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    at = starts[:-1]
    while len(rest):
        goes_on = rest > 127
        data[at] = rest.astype(np.uint8) | (goes_on.view(np.uint8) << 7)
        longer = np.flatnonzero(goes_on)
        at = at.take(longer) + 1
        rest = rest.take(longer) >> 7
    return to_binary(data, starts[bounds])


def decode_varints(
    column: pa.Array | pa.ChunkedArray, rising: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The ragged array that `pack` stored."""
    data, byte_bounds = from_binary(column, np.uint8)
    goes_on = data > 127
    values = data.compress(~goes_on).astype(np.int64)
    inner = np.flatnonzero(goes_on)
    bounds = byte_bounds - np.searchsorted(inner, byte_bounds)
    # The longer values are completed backwards, from the byte before their last one.
    passed = np.flatnonzero(~goes_on[1:].take(inner))
    at = inner.take(passed)
    longer = at - passed
    while len(longer):
        values[longer] = (values.take(longer) << 7) | (data.take(at) & 127)
        at -= 1
        still = np.flatnonzero(goes_on.take(at))
        longer, at = longer.take(still), at.take(still)
    if rising:
        sums = sizes_to_offsets(values)
        values = sums[1:] - np.repeat(sums[bounds[:-1]], np.diff(bounds))
    return values, bounds
