"""Tests that the word encoder's fast paths reduce work without changing token IDs. All texts are synthetic."""

from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loadloom.llm import tokenizing
from loadloom.llm.queries import load_word_vocabulary


def assert_matches_reference_encoding(vocabulary, *batches):
    encode = vocabulary.encoder()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for texts in batches:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encode(pa.array(["sliced off", *texts], pa.string())[1:])
        assert counts.tolist() == [len(tokens) for tokens in expected]
        assert token_ids.tolist() == [token for tokens in expected for token in tokens]


def test_only_non_alphabetic_words_use_full_tokenizer(monkeypatch):
    original_encode = tokenizing._encode
    normalized_words = []

    def encode_spy(tokenizer, texts):
        normalized_words.extend(
            word for text in texts for word in text.split() if tokenizer.normalizer
        )
        return original_encode(tokenizer, texts)

    monkeypatch.setattr(tokenizing, "_encode", encode_spy)
    assert_matches_reference_encoding(
        load_word_vocabulary(), ["Load, Größe, Нагрузка 24h", "load 24h"], ["24h peak,"]
    )
    assert set(normalized_words) == {",", "24h"}


def test_alphabet_characters_match_reference_encoding_across_contexts():
    templates = (
        "{0}",
        "{0}{0}",
        "A{0}z",
        "É{0}.",
        "{0}'s",
        "{0}\u030c",
        "Ж{0}<|endoftext|>{0}<|ENDOFTEXT|>",
    )
    texts = [
        template.format(chr(code_point))
        for template, code_point in product(templates, range(0x530))
    ]
    assert_matches_reference_encoding(load_word_vocabulary(), texts)


def test_added_token_is_matched_inside_word():
    tokenizer = Tokenizer.from_str(load_word_vocabulary().definition)
    tokenizer.add_special_tokens(["kWh"])
    assert_matches_reference_encoding(
        replace(load_word_vocabulary(), definition=tokenizer.to_str()),
        ["perkWhs, kWh kwh"],
    )


@pytest.mark.parametrize("by_letter", [False, True])
def test_token_ids_are_unchanged_after_cache_eviction(monkeypatch, by_letter):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 4)
    batches = (
        ["one two"],
        [],
        [None, ""],
        ["two", "three,  four\tfive "],
        ["  "],
        ["five one.", None, "six"],
    )
    assert_matches_reference_encoding(
        replace(load_word_vocabulary(), by_letter=by_letter), *batches
    )
