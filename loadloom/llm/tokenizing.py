"""Encode text columns to token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from loadloom.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)
from loadloom.llm.words import WHITESPACE_TABLE

# A task clears its cache of encoded words once it exceeds this size.
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256

# Latin and Cyrillic letters. In Unicode, they neither compose with each other nor have context-sensitive casing.
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x250), *range(0x400, 0x500)))))

_OTHER, _LETTER, _MARK = range(3)

# Maps texts to their concatenated token ids and the token count per text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, which is shipped to executors with the job, and its end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace, never merges across it, and never merges a letter with
    the punctuation after it. Encoded words are then cached, which gives the same ids several times faster.

    Set ``by_letter`` only if it also normalizes a run of Latin or Cyrillic letters one letter at a time, and never
    splits such a run. Words of these letters then go straight to the tokenizer's model, at about half the cost.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False
    by_letter: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        by_word: bool = False,
        directory: str | None = None,
        by_letter: bool = False,
    ) -> Vocabulary:
        """Load a tokenizer file from ``directory`` (default: ``$TOKENIZER_DIR``). Executors do not need the file."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        return cls(definition, end_id, by_word, by_letter)

    def id_type(self) -> np.dtype:
        """Return the smallest unsigned dtype that holds every token id."""
        return np.min_scalar_type(
            max(self.end_id, *self._tokenizer().get_vocab().values())
        )

    def encoder(self) -> Encoder:
        """Build an encoder for use within one task. It adds no special tokens and treats null as empty."""
        # Spark gives a task one core; the library would otherwise start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._tokenizer()
        if not self.by_word:
            return lambda texts: _encode(tokenizer, texts.to_pylist())
        char_map = _build_normalization_map(tokenizer) if self.by_letter else {}
        word_encoder = (
            _build_fast_path_encoder(tokenizer, char_map)
            if char_map
            else _build_word_encoder(tokenizer)
        )
        return _CachingEncoder(word_encoder, _byte_kinds(tokenizer))

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode(
    tokenizer: Tokenizer, texts: list[str | None]
) -> tuple[np.ndarray, np.ndarray]:
    # Encode one text at a time to limit memory: the library's result takes about 100 bytes per token.
    encodings = (
        tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0]
        for text in texts
    )
    ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array(
        [len(text_ids) for text_ids in ids], np.int64
    )


def _build_word_encoder(
    tokenizer: Tokenizer, normalize: Callable[[str], str] = str
) -> Encoder:
    # Words never contain a newline, so a newline token can delimit the words of a batch encoded in one call.
    tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = _encode(
            tokenizer,
            [
                normalize("\n".join(b.to_numpy(zero_copy_only=False))) + "\n"
                for b in batches
            ],
        )
        is_separator = ids == tokenizer.token_to_id("\n")
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    return encode


def _build_normalization_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map letters to their normalized, pre-tokenized form. The map is empty if an added token could occur in a word."""
    if any(
        token.normalized or token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    char_map = {letter: "".join(pre_tokenize(letter)) for letter in _LETTERS}
    return {
        letter: mapped
        for letter, mapped in char_map.items()
        if pre_tokenize(f"a{letter}a") == [f"a{mapped}a"]
    }


def _build_fast_path_encoder(tokenizer: Tokenizer, char_map: dict[str, str]) -> Encoder:
    """Build an encoder that uses only the model for words of ``char_map`` letters, and the full tokenizer otherwise."""
    table = [
        char_map.get(chr(code_point), chr(code_point))
        for code_point in range(ord(max(char_map)) + 1)
    ]
    encode_fast = _build_word_encoder(
        Tokenizer(tokenizer.model), lambda text: text.translate(table)
    )
    encode_fallback = _build_word_encoder(tokenizer)
    fast_pattern = f"^[{''.join(char_map)}]*$"

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        use_fast = pc.match_substring_regex(words, fast_pattern).to_numpy(
            zero_copy_only=False
        )
        parts = encode_fast(words.filter(use_fast)), encode_fallback(
            words.filter(~use_fast)
        )
        ids, lengths = map(np.concatenate, zip(*parts))
        input_order = (
            np.where(
                use_fast, np.cumsum(use_fast), use_fast.sum() + np.cumsum(~use_fast)
            )
            - 1
        )
        return _take_segments(ids, lengths_to_offsets(lengths), input_order)

    return encode


def _byte_kinds(tokenizer: Tokenizer) -> bytes:
    """Build a translation table that classifies bytes as letter, punctuation not used in added tokens, or other."""
    reserved = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation = set(string.punctuation) - set(reserved)
    kinds = dict.fromkeys(string.ascii_letters, _LETTER) | dict.fromkeys(
        punctuation, _MARK
    )
    return bytes(kinds.get(chr(byte), _OTHER) for byte in range(256))


def _take_segments(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = offsets[indices]
    lengths = offsets[1:][indices] - starts
    return ids[concat_ranges(starts, lengths)], lengths


class _CachingEncoder:
    """An encoder that caches token ids per word and delegates cache misses to another encoder."""

    def __init__(self, word_encoder: Encoder, byte_kinds: bytes):
        self._encode_new = word_encoder
        self._byte_kinds = byte_kinds
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        words, bounds = self._split(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        ids, lengths = _take_segments(
            self._ids,
            self._offsets,
            cache_indices.take(dict_encoded.indices.to_numpy()),
        )
        return ids, np.diff(lengths_to_offsets(lengths)[bounds])

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, and the index of each text's first word followed by the total word count.

        Punctuation after a letter starts a new word. Each word keeps its leading space to avoid compacting the buffer.
        """
        raw, text_offsets = to_byte_buffer(texts)
        normalized = raw.tobytes().translate(WHITESPACE_TABLE)
        data, kinds = (
            np.frombuffer(buf, np.uint8)
            for buf in (normalized, normalized.translate(self._byte_kinds))
        )
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return binary_column(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        query_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return cache_indices

    def _learn(self, new_words: pa.Array) -> None:
        ids, lengths = self._encode_new(
            pc.ascii_ltrim(new_words.cast(pa.large_string()), " ")
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(lengths)]
        )
        self._ids = np.concatenate([self._ids, ids])
