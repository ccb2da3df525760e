"""Array helpers for vectorized text processing: ragged ranges, runs, hashing and raw string buffers."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run in which all columns are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def span_sums(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return the sum of each span. Spans may be empty or overlap, and sums of hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums[starts + lengths] - prefix_sums[starts]


def span_minima(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each non-empty span. Uses sparse-table doubling, so cost is independent of span overlap."""
    minima, width = values[starts], 1
    while len(active := np.flatnonzero(ends - starts > width)):
        minima[active] = np.minimum(
            values[starts[active]], values[ends[active] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with the length of the first field passed. Omitted fields are zero-filled."""
    table = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        table[name] = values
    return table


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary column without copying the bytes. Inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(
    row_indices: np.ndarray, n_rows: int, values: pa.Array | np.ndarray
) -> pa.Array:
    """Group values into one list per row. ``row_indices`` must be non-decreasing."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def struct_column(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct column from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_covered_intervals(
    groups: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray | int = 1,
    needed: int = 1,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal ranges where a group's half-open intervals have a total weight of at least ``needed``.

    Uses a sweep line and returns each range's group, start and end. With the defaults, this is the interval union.
    """
    base = groups.astype(np.int64) << 32
    points = np.concatenate([base + starts, base + ends])
    deltas = np.broadcast_to(np.asarray(weights, np.int64), len(base))
    order = np.argsort(points)
    points = points[order]
    coverage = np.cumsum(np.concatenate([deltas, -deltas])[order])
    run_starts, run_lengths = find_runs(points)
    edges = points[run_starts][
        np.diff(coverage[run_starts + run_lengths - 1] >= needed, prepend=False)
    ]
    return edges[::2] >> 32, edges[::2] & 0xFFFFFFFF, edges[1::2] & 0xFFFFFFFF
