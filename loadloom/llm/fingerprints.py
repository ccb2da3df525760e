"""Locality-sensitive fingerprints of whole texts: similar texts produce similar digests.

A five-byte window slides over the UTF-8 text. Its last byte and each pair of the other bytes form six triplets,
which are hashed into 256 buckets. The digest stores the quartile of each bucket's count in two bits, after a four-byte
header: a checksum, the logarithm of the length, and the ratios of the first two quartiles to the third.
"""

import zlib
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from loadloom.llm.arrays import to_byte_buffer
from loadloom.llm.shards import annotate

_WINDOW_BYTES = 5
_NUM_BUCKETS = 256
_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + _NUM_BUCKETS // 4
_SHIFTS = np.array([6, 4, 2, 0], np.uint8)

# Hash in chunks of this size so the working set fits in the CPU cache regardless of text length.
_CHUNK_BYTES = 1 << 16

# The multipliers of MurmurHash3's 32-bit finalizer.
_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))

# Quantization steps per doubling of the length, and for quartile ratios between 0 and 1.
_LENGTH_STEPS = 4
_RATIO_STEPS = 16

# Penalties for buckets that differ by 0 to 3 quartiles, then the per-step penalty and cap for each header byte.
_BUCKET_PENALTIES = np.array([0, 1, 2, 6], np.uint8)
_HEADER_PENALTIES = np.array([1, 6, 4, 4])
_HEADER_LIMITS = np.array([1, 96, 32, 32])

# Distances are capped at the expected distance of digests with independent buckets plus the maximum header penalty.
MAX_DISTANCE = 416 + int(_HEADER_LIMITS.sum())


def with_fingerprint(
    df: DataFrame, text: Column | str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the digest of each row's text as 136 hexadecimal digits, without a shuffle.

    Texts of any length get a digest, and null is treated as empty. Identical texts have identical digests.
    """
    return annotate(
        df, [text], lambda texts: [compute_digests(texts)], f"`{output_col}` string"
    )


def with_similarity(
    df: DataFrame, fingerprint: Column | str, **others: Column | str
) -> DataFrame:
    """Add one column per keyword argument with the similarity between that argument's digest and ``fingerprint``.

    Similarity ranges from 1 for identical digests to 0 at :data:`MAX_DISTANCE`. It is null if either digest is null.
    """

    def compute_similarities(reference: pa.Array, *columns: pa.Array) -> list[pa.Array]:
        return [
            pc.subtract(
                1.0, pc.divide(compute_distances(reference, other), float(MAX_DISTANCE))
            )
            for other in columns
        ]

    return annotate(
        df,
        [fingerprint, *others.values()],
        compute_similarities,
        ", ".join(f"`{name}` double" for name in others),
    )


def compute_digests(texts: pa.Array) -> list[str]:
    """Return the hex digest of each text."""
    data, offsets = to_byte_buffer(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts, axis=1)[
        :, [_NUM_BUCKETS * quartile // 4 - 1 for quartile in (1, 2, 3)]
    ]
    codes = sum((counts > quartiles[:, [i]]).view(np.uint8) for i in range(3))
    body = np.bitwise_or.reduce(
        codes.reshape(len(codes), -1, len(_SHIFTS)) << _SHIFTS, axis=2
    )
    checksums = [zlib.crc32(data[start:end]) & 0xFF for start, end in pairwise(offsets)]
    log_lengths = np.log2(np.diff(offsets) + 1) * _LENGTH_STEPS
    ratios = quartiles[:, :2] * _RATIO_STEPS // np.maximum(quartiles[:, 2:], 1)
    header = np.column_stack([checksums, log_lengths, ratios]).astype(np.uint8)
    return [digest.tobytes().hex() for digest in np.hstack([header, body])]


def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the distance between each pair of digests, from 0 to :data:`MAX_DISTANCE`."""
    left_bytes = _decode_fingerprints(left)
    right_bytes = _decode_fingerprints(right)
    header_diffs = np.abs(
        left_bytes[:, :_HEADER_BYTES].astype(int) - right_bytes[:, :_HEADER_BYTES]
    )
    distances = np.minimum(header_diffs * _HEADER_PENALTIES, _HEADER_LIMITS).sum(axis=1)
    for shift in _SHIFTS:
        left_codes, right_codes = (
            (digests[:, _HEADER_BYTES:] >> shift & 3).view(np.int8)
            for digests in (left_bytes, right_bytes)
        )
        distances += _BUCKET_PENALTIES[np.abs(left_codes - right_codes)].sum(
            axis=1, dtype=int
        )
    null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    return pa.array(np.minimum(distances, MAX_DISTANCE), mask=null_mask)


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    hex_digits = "".join(fingerprints.fill_null("00" * _DIGEST_BYTES).to_pylist())
    return np.frombuffer(bytes.fromhex(hex_digits), np.uint8).reshape(
        len(fingerprints), _DIGEST_BYTES
    )


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count triplets per text and bucket. Texts are left-padded with zeros so that every byte ends a window."""
    pad_width = _WINDOW_BYTES - 1
    padded = np.insert(data, np.repeat(offsets[:-1], pad_width), 0)
    # Segment 2i is the padding before text i, whose counts are discarded. Segment 2i + 1 is the text itself.
    boundaries = (
        np.repeat(offsets, 2)[:-1]
        + (np.arange(2 * len(offsets) - 1) + 1) // 2 * pad_width
    )
    counts = np.zeros((len(offsets) - 1, _NUM_BUCKETS), np.int64)
    for start in range(pad_width, len(padded), _CHUNK_BYTES):
        end = min(start + _CHUNK_BYTES, len(padded))
        first, last = (np.searchsorted(boundaries, [start, end - 1], "right") - 1) // 2
        sizes = np.diff(boundaries[2 * first : 2 * last + 3].clip(start, end))
        bucket_offsets = np.repeat(np.arange(len(sizes)) * _NUM_BUCKETS, sizes)
        chunk = padded[start - pad_width : end].astype(np.uint32)
        current, *lagged = (
            chunk[pad_width - lag : len(chunk) - lag] for lag in range(_WINDOW_BYTES)
        )
        for salt, (second, third) in enumerate(combinations(lagged, 2), start=1):
            hashes = (
                current | second << 8 | third << 16 | np.uint32(salt << 24)
            ) * _MULTIPLIERS[0]
            buckets = (hashes ^ hashes >> 13) * _MULTIPLIERS[1] >> 24
            histogram = np.bincount(
                bucket_offsets + buckets, minlength=len(sizes) * _NUM_BUCKETS
            )
            counts[first : last + 1] += histogram.reshape(-1, _NUM_BUCKETS)[1::2]
    return counts
