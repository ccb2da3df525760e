"""Tests for tokenization and best-fit packing, using the underlying tokenizer and a linear search as references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadloom.llm.packing import pack_best_fit, pack_documents
from loadloom.llm.queries import load_word_vocabulary
from loadloom.llm.tokenizing import Vocabulary
from tests.llm.making import (
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZ9 \n\t\r\x0b\x1c\x85\xa0\0.,=|'Σİ漢😀",
    "\u0301",
    "'s",
    "e\u0301",
    "<|endoftext|>",
    "tion",
]


@pytest.fixture(scope="module")
def encoders():
    return load_word_vocabulary().encoder(), Tokenizer.from_str(
        load_word_vocabulary().definition
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encode_by_word, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encode_by_word(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 21]))
def test_assigns_each_chunk_to_best_fit_window(lengths, capacity):
    free_space = []
    for length, window, offset in zip(
        lengths, *pack_best_fit(np.array(lengths), capacity)
    ):
        best_fit = min((space for space in free_space if space >= length), default=None)
        free_space += [] if best_fit else [capacity]
        assert free_space[window] == (best_fit or capacity) == capacity - offset
        free_space[window] -= length


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packs_every_token_once_and_splits_only_long_documents(
    spark, small_shards, name, by_word
):
    vocabulary = Vocabulary.from_file(name, 70_000, by_word)
    window = 64
    rows = [
        *enumerate([None, "", prose(1, 5000), *(prose(i, i % 11) for i in range(300))])
    ]
    rows += [(None, "no id")] + [(5000, "a third of all rows")] * 150
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary,
        window,
        9,
        pool_bytes=40_000,
    )
    assert get_executed_plan(packed_df).count("Exchange") == 1
    sequences = packed_df.collect()
    actual = Counter()
    expected = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.input_ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            actual[
                chunk.doc_id,
                chunk.start,
                chunk.doc_tokens,
                tuple(ids[offset : offset + chunk.length]),
            ] += 1
            offset += chunk.length
        assert offset == sequence.n_tokens <= window
        assert ids[offset:] == (
            [] if offset.bit_count() == 1 else [9] * (window - offset)
        )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + window])
            for start in range(0, len(ids), window)
        )
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.96 * window * len(
        sequences
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(documents(spark, []), load_word_vocabulary()).collect() == []
