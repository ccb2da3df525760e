"""Vectorized word splitting and n-gram hashing for text columns, without creating a Python object per word."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    span_sums,
)

_ALL_BYTES = bytes(range(256))
_CHUNK_BYTES = 8
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

# Translation tables that turn every separator into a space. Bytes of non-ASCII characters always belong to words.
WHITESPACE_TABLE = re.sub(rb"[\t-\r]", b" ", _ALL_BYTES)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", _ALL_BYTES.lower())
ALPHABETIC_LOWER_TABLE = re.sub(rb"[0-9]", b" ", ALPHANUMERIC_LOWER_TABLE)


class Words:
    """The words of a text column, indexed consecutively across texts.

    Text ``i`` has ``counts[i]`` words starting at index ``firsts[i]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        raw, self.text_offsets = to_byte_buffer(padded)
        self.data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * _CHUNK_BYTES, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.data != ord(" "), prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        text_bounds = np.searchsorted(self.starts, self.text_offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def byte_offsets(
        self, rows: np.ndarray | int, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return the offset in ``data`` of the given word of each text, or the text's end if it has too few words."""
        starts = (
            self.starts.take(self.firsts[rows] + word_indices, mode="clip")
            if len(self.starts)
            else 0
        )
        return np.where(
            word_indices < self.counts[rows], starts, self.text_offsets[rows + 1] - 1
        )

    def column(self) -> pa.Array:
        """Return the words as a binary array."""
        return binary_column(
            self.data[self.data != ord(" ")], lengths_to_offsets(self.lengths)
        )

    def joined(self) -> pa.Array:
        """Return each text as bytes, with exactly one space after every word."""
        keep_mask = self.data != ord(" ")
        keep_mask[self.starts + self.lengths] = True
        return binary_column(
            self.data[keep_mask],
            lengths_to_offsets(span_sums(self.lengths + 1, self.firsts, self.counts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(_CHUNK_BYTES - remaining, 0)).view(np.uint64)
            return mix64(
                (chunks[offsets] << excess_bits)
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > _CHUNK_BYTES)
        n_tails = (self.lengths[long_words] - 1) // _CHUNK_BYTES
        word_idx = np.repeat(long_words, n_tails)
        offsets = concat_ranges(np.ones_like(n_tails), n_tails) * _CHUNK_BYTES
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_words] += span_sums(
            tail_hashes, lengths_to_offsets(n_tails)[:-1], n_tails
        )
        return hashes

    def run_hashes(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit polynomial hash of each n-gram of ``widths`` words starting at word ``start_indices``."""
        weighted = self.hashes()
        weighted *= np.cumprod(np.full(len(weighted), GOLDEN_GAMMA))
        sums = span_sums(weighted, start_indices, widths)
        sums *= np.cumprod(np.full(len(weighted), _GOLDEN_GAMMA_INVERSE))[start_indices]
        return mix64(sums)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and the shingle count per text.

        A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
        """
        widths = np.minimum(self.counts, width)
        counts = np.where(self.counts > 0, self.counts - widths + 1, 0)
        return (
            self.run_hashes(
                concat_ranges(self.firsts, counts), np.repeat(widths, counts)
            ),
            counts,
        )
